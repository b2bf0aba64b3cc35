"""Landed nested person records: allow-list flattening and load checks.

Records are delivered at least once, so every job works on one row per
``record_id`` (the earliest arrival).  Flattening first projects the 18
allow-listed leaves, so Parquet reads only those nested columns and the
de-duplication shuffle carries nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from personae import schemas
from personae.functions.columns import birth_date_from_text, format_address

RECORD_KEYS = ["record_id", "batch_id", "seq", "fetched_at", "arrived_at"]


def person_leaves(df: DataFrame, struct_col: str = "user", keep: list[str] | None = None,
                  leaves: list[str] | None = None) -> DataFrame:
    """Required person paths of ``struct_col`` as flat leaf columns (all 18, or ``leaves``).

    A leaf is NULL when it or any parent struct is NULL.
    """
    wanted = set(leaves or schemas.LEAF_COLUMNS)
    cols = [F.col(f"{struct_col}.{path}").alias(leaf) for path, leaf in schemas.REQUIRED_PATHS
            if leaf in wanted]
    return df.select(*(keep or []), *cols)


def person_columns() -> list[Column]:
    """The 17 person columns of the published table, from leaf columns."""
    c = F.col
    return [
        c("p_first").alias("first_name"), c("p_last").alias("last_name"),
        c("p_title").alias("title"), c("p_gender").alias("gender"),
        c("p_email").alias("email"), c("p_phone").alias("phone"), c("p_cell").alias("cell"),
        c("p_nat").alias("nationality"),
        birth_date_from_text("p_dob_date").alias("birth_date"),
        c("p_dob_age").alias("age"),
        format_address("p_street_number", "p_street_name").alias("address"),
        c("p_city").alias("city"), c("p_state").alias("state"), c("p_country").alias("country"),
        c("p_postcode").alias("postcode"), c("p_latitude").alias("latitude"),
        c("p_longitude").alias("longitude"),
    ]


def missing_paths() -> Column:
    """Required paths that are NULL (or under a NULL parent), in order."""
    return F.array_compact(F.array(*[
        F.when(F.col(leaf).isNull(), F.lit(path)) for path, leaf in schemas.REQUIRED_PATHS
    ]))


def bad_birth_date() -> Column:
    """Birth timestamp text present but not a readable yyyy-MM-dd date."""
    return F.col("p_dob_date").isNotNull() & birth_date_from_text("p_dob_date").isNull()


def first_delivery() -> Column:
    """Ordering that picks a record's first delivery: earliest arrival, then batch and seq."""
    return F.struct("arrived_at", "batch_id", "seq")


def distinct_record_leaves(records: DataFrame, leaves: list[str] | None = None) -> DataFrame:
    """One row per record_id (its first delivery) with the leaf columns (all, or ``leaves``).

    Only the requested leaves are read and carried through the shuffle.
    """
    lv = person_leaves(records, keep=RECORD_KEYS, leaves=leaves)
    rest = [c for c in lv.columns if c != "record_id"]
    return (lv.groupBy("record_id")
            .agg(F.min_by(F.struct(*rest), first_delivery()).alias("r"))
            .select("record_id", "r.*"))


def flatten_records(records: DataFrame) -> DataFrame:
    """One flat row per distinct record_id: record_id and the 17 person columns."""
    return distinct_record_leaves(records).select("record_id", *person_columns())


def find_missing_fields(records: DataFrame) -> DataFrame:
    """Records lacking any required path: record_id and the missing paths."""
    return (distinct_record_leaves(records)
            .select("record_id", missing_paths().alias("missing"))
            .where(F.size("missing") > 0))


def find_bad_birth_dates(records: DataFrame) -> DataFrame:
    """Records whose birth timestamp text is present but not a valid date."""
    return (distinct_record_leaves(records, ["p_dob_date"])
            .where(bad_birth_date())
            .select("record_id", F.col("p_dob_date").alias("dob_date")))
