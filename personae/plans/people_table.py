"""Jobs that change the published people table: repair, newer predictions, published changes.

Each reads a version, makes the next one and publishes it from that version, so two
writers can't lose each other's rows: the later one fails and starts again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from personae import schemas
from personae.functions.columns import normalise_email
from personae.operators.enrich import ANSWER, PAIR, build_prediction_lookup, latest_prediction_per_name
from personae.operators.people import records_by_email
from personae.operators.profiles import bad_coordinate, bad_email, no_number
from personae.plans.loads import merged_people
from personae.sources import table_store
from personae.sources.records import person_columns
from personae.sources.storage import stage
from personae.schemas import LEAF_COLUMNS, USER_COLUMNS


def people_snapshot_as_of(users: DataFrame, records: DataFrame, responses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The people table as it stood at ``as_of``, from all that had arrived by then.

    ``users`` is the table before the first record landed.  A record counts from its
    arrival, whenever it was fetched, and an answer of the name service from its request.
    """
    landed = records.where(F.col("arrived_at") <= F.lit(as_of))
    answered = responses.where(F.col("requested_at") <= F.lit(as_of))
    return merged_people(users, landed, build_prediction_lookup(answered))


def refreshed_predictions(users: DataFrame, responses: DataFrame) -> DataFrame:
    """The people table with the newest usable answer of each exact name pair in place of the stored one.

    Rows whose pair has no answer, or whose name is incomplete, keep what they have.
    """
    newest = stage(latest_prediction_per_name(responses).select(*PAIR, F.struct(*ANSWER).alias("newest")), "newest-answers")
    answered = F.col("newest").isNotNull()
    return users.join(newest, PAIR, "left").select(
        *[F.when(answered, F.col(f"newest.{c}")).otherwise(F.col(c)).alias(c) if c in ANSWER else F.col(c) for c in USER_COLUMNS])


# Columns whose gaps a person's landed records can fill.
FILLED = ["first_name", "last_name", "title", "gender", "nationality", "birth_date"]


def landed_values(records: DataFrame) -> DataFrame:
    """Per normalised e-mail, the newest value of each of the ``FILLED`` columns that isn't NULL."""
    rows = records_by_email(records, LEAF_COLUMNS).select("email_key", "fetched_at", "record_id", *person_columns())
    return rows.groupBy("email_key").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("fetched_at", "record_id"))).alias(f"landed_{c}") for c in FILLED])


def repaired_people(users: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired people table, and the rows taken out of it with their ``reasons``.

    Gaps are filled column by column from the person's landed records, then equal rows
    become one, and rows without usable contacts or coordinates go to the quarantine.
    Only rows with a gap and an e-mail are looked up; the others stay where they are.
    """
    gaps = F.col("email").isNotNull() & F.array_contains(F.array(*[F.col(c).isNull() for c in FILLED]), True)
    filled = (users.where(gaps).withColumn("email_key", normalise_email("email")).join(landed_values(records), "email_key", "left")
              .select(*[F.coalesce(c, f"landed_{c}").alias(c) if c in FILLED else F.col(c) for c in USER_COLUMNS]))
    faults = {"bad_email": bad_email(), "no_number": no_number(), "bad_latitude": bad_coordinate("latitude", 90),
              "bad_longitude": bad_coordinate("longitude", 180)}
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    judged = stage(users.where(~gaps).select(*USER_COLUMNS).unionByName(filled).distinct().withColumn("reasons", reasons), "repaired-people")
    return judged.where(F.size("reasons") == 0).drop("reasons"), judged.where(F.size("reasons") > 0)


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that ``new`` has more or fewer times than ``old``: ``change``, ``copies`` and the row.

    Both tables are first reduced to distinct rows with their number, so that a row
    repeated very often costs one row per task.
    """
    counted = (new.select(*USER_COLUMNS, F.lit(1).alias("difference"))
               .unionByName(old.select(*USER_COLUMNS, F.lit(-1).alias("difference")))
               .groupBy(*USER_COLUMNS).agg(F.sum("difference").alias("difference")).where(F.col("difference") != 0))
    return counted.select(F.when(F.col("difference") > 0, "added").otherwise("removed").alias("change"),
                          F.abs("difference").alias("copies"), *USER_COLUMNS)


def current_people(spark, table: str, root: str) -> tuple[DataFrame, int]:
    """The people table as it is now, and the number of its version (0 before the first)."""
    version = table_store.current_version(spark, root, table)
    people = spark.read.schema(schemas.USERS).parquet(version.path) if version else spark.table(table)
    return people, version.number if version else 0


def refresh_published_predictions(responses: DataFrame, table: str, root: str) -> DataFrame:
    """Publish :func:`refreshed_predictions` of ``table``; return the new version."""
    spark = responses.sparkSession
    people, base = current_people(spark, table, root)
    path = table_store.publish(refreshed_predictions(people, responses), table, root, schemas.USERS, base, "newest predictions")
    return spark.read.schema(schemas.USERS).parquet(path)


def repair_published_people(records: DataFrame, table: str, root: str) -> DataFrame:
    """Publish :func:`repaired_people` of ``table`` and its quarantine in one switch; return the new version."""
    spark = records.sparkSession
    people, base = current_people(spark, table, root)
    kept, quarantine = repaired_people(people, records)
    path = table_store.publish(kept, table, root, schemas.USERS, base, "repair", {"quarantine": quarantine})
    return spark.read.schema(schemas.USERS).parquet(path)


def merge_with_changes(records: DataFrame, responses: DataFrame, table: str, root: str) -> DataFrame:
    """Merge the landed people into ``table`` and publish the changes with it; return the changes."""
    spark = records.sparkSession
    people, base = current_people(spark, table, root)
    merged = stage(merged_people(people, records, build_prediction_lookup(responses)), "merged-people")
    changes = table_changes(people, merged)
    table_store.publish(merged, table, root, schemas.USERS, base, "merge", {"changes": changes})
    return spark.read.schema(changes.schema).parquet(table_store.current_version(spark, root, table).beside["changes"])
