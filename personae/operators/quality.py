"""Data-quality views of the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from personae.functions.columns import birth_date_from_text, count_where, strip_space, utc_date
from personae.sources.records import distinct_record_leaves, first_delivery


def untidy_text_fields(records: DataFrame) -> DataFrame:
    """Records whose names carry edge white space or whose e-mail has it or upper case."""
    lv = distinct_record_leaves(records, ["p_first", "p_last", "p_email"])
    first, last, email = F.col("p_first"), F.col("p_last"), F.col("p_email")
    flags = F.array_compact(F.array(
        F.when(first != strip_space(first), F.lit("first_name")),
        F.when(last != strip_space(last), F.lit("last_name")),
        F.when((email != strip_space(email)) | (email != F.lower(email)), F.lit("email"))))
    return (lv.select("record_id", first.alias("first_name"), last.alias("last_name"),
                      email.alias("email"), flags.alias("untidy"))
            .where(F.size("untidy") > 0))


def implied_age(birth: str, on: str):
    """Whole years from ``birth`` to the date ``on``; a 29 February birthday
    is reached on 1 March in other years."""
    b, d = F.col(birth), F.col(on)
    years = F.year(d) - F.year(b)
    before = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (years - F.when(before, 1).otherwise(0)).cast("bigint")


def age_birth_date_mismatch(records: DataFrame) -> DataFrame:
    """Records whose stated age differs from the age implied by birth date and fetch time."""
    lv = distinct_record_leaves(records, ["p_dob_date", "p_dob_age"]).select(
        "record_id", birth_date_from_text("p_dob_date").alias("birth_date"), "fetched_at",
        F.col("p_dob_age").alias("stated_age"),
        utc_date("fetched_at").alias("fetch_day"))
    return (lv.where(F.col("stated_age").isNotNull() & F.col("birth_date").isNotNull())
            .withColumn("implied_age", implied_age("birth_date", "fetch_day"))
            .where(F.col("stated_age") != F.col("implied_age"))
            .select("record_id", "birth_date", "fetched_at", "stated_age", "implied_age"))


def late_arrival_report(records: DataFrame) -> DataFrame:
    """Per UTC day of fetch: records, and how many landed over an hour / a day late."""
    first = (records.groupBy("record_id")
             .agg(F.min_by("fetched_at", first_delivery()).alias("fetched_at"),
                  F.min("arrived_at").alias("arrived_at")))
    lag = F.unix_micros("arrived_at") - F.unix_micros("fetched_at")
    hour = 3600 * 1_000_000
    return (first.withColumn("lag", lag)
            .groupBy(utc_date("fetched_at").alias("day")).agg(
                F.count(F.lit(1)).alias("records"),
                count_where(F.col("lag") > hour).alias("over_hour"),
                count_where(F.col("lag") > 24 * hour).alias("over_day"),
                F.floor(F.max("lag") / 1_000_000).cast("bigint").alias("max_lag_seconds")))


def redeliveries_by_batch(records: DataFrame) -> DataFrame:
    """Per run (of each record's first delivery): records, deliveries and repeats.

    ``redelivered`` counts records that landed more than once, ``extra_copies``
    the deliveries beyond the first, and ``max_copies`` the most copies of
    one record; these size the de-duplication state of the streams.
    """
    per_record = records.groupBy("record_id").agg(
        F.min_by("batch_id", first_delivery()).alias("batch_id"),
        F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").alias("deliveries"),
        count_where(F.col("copies") > 1).alias("redelivered"),
        (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
        F.max("copies").alias("max_copies"))
