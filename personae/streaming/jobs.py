"""Structured Streaming versions of the load and the reports.

Every stream reads its landing folder with a fixed schema, counts a record by
its first delivery only, however late copies of it arrive, and writes
through an epoch sink so a restart after a stop neither loses nor repeats
rows.  Lookups (decoded name-service answers) are static tables staged
once and joined to each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from personae import schemas
from personae.functions.columns import count_where, round_ratio, same_label
from personae.operators.enrich import ANSWER, PAIR, usable_responses
from personae.operators.quality import late_arrival_report
from personae.plans.loads import CHECK_NAMES, checked_rows
from personae.sources.payloads import classify_payloads, element_leaves, payload_elements
from personae.sources.records import distinct_record_leaves, person_columns
from personae.sources.storage import exists
from personae.streaming.sinks import read_epochs, run_until_caught_up, write_epoch

USERS_WITH_ID = T.StructType([T.StructField("record_id", T.LongType()), *schemas.USERS.fields])
QUARANTINE = "record_id bigint, reasons array<string>"
SEEN = T.StructType([T.StructField("record_id", T.LongType())])


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def record_writer(fn: Callable[[DataFrame, int], None], seen: str,
                  leaves: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch function so that it gets each record once, by its first delivery, as leaf columns.

    ``seen`` is the folder with the record_ids of every micro-batch.  Records of earlier
    ones are left out; a replay doesn't count its own first attempt.  The history is
    read in place, and only ids that come again leave their files.
    """
    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        firsts = distinct_record_leaves(batch, leaves)
        if exists(spark, seen):
            earlier = read_epochs(spark, seen, SEEN).where(F.col("epoch") < epoch_id).select("record_id")
            again = earlier.join(batch.select("record_id").distinct(), "record_id", "left_semi")
            firsts = firsts.join(again, "record_id", "left_anti")
        firsts.persist()
        try:
            fn(firsts, epoch_id)
            write_epoch(firsts.select("record_id"), seen, epoch_id)
        finally:
            firsts.unpersist()
    return run


# --- payloads -> flat records ------------------------------------------------------------

PAYLOAD_QUARANTINE = T.StructType([T.StructField("payload_id", T.LongType()),
                                   T.StructField("batch_id", T.LongType()),
                                   T.StructField("status", T.IntegerType()),
                                   T.StructField("reason", T.StringType())])


def stream_payloads_to_records(payloads: DataFrame, sink: str, quarantine: str,
                               checkpoint: str) -> None:
    """Explode each good payload into flat records; quarantine bad payloads with the reason."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        # Each body is parsed once; both outputs read the classified rows.
        classified = classify_payloads(batch).persist()
        try:
            write_epoch(classified.where(F.col("reason").isNotNull())
                        .select("payload_id", "batch_id", "status", "reason"), quarantine, epoch_id)
            write_epoch(element_leaves(payload_elements(classified))
                        .select("payload_id", "position", *person_columns()), sink, epoch_id)
        finally:
            classified.unpersist()

    run_until_caught_up(payloads.writeStream.foreachBatch(process), checkpoint)


def flat_payload_schema() -> T.StructType:
    return T.StructType([T.StructField("payload_id", T.LongType()),
                         T.StructField("position", T.IntegerType()),
                         *schemas.USERS.fields[:17]])


# --- records -> users --------------------------------------------------------------------

def stream_records_to_users(records: DataFrame, status: DataFrame, sink: str, quarantine: str,
                            checkpoint: str) -> None:
    """Flatten, check and enrich each first delivery; good rows to ``sink``, bad to ``quarantine``.

    ``status`` is the staged pair status (:func:`personae.operators.enrich.pair_status`).
    The ids of all records seen are kept beside the sink.
    """
    def process(firsts: DataFrame, epoch_id: int) -> None:
        checked = checked_rows(firsts, status, ["record_id"])
        reasons = F.array_compact(F.array(
            F.when(F.col("has_missing"), F.lit(CHECK_NAMES[0])),
            F.when(F.col("bad_birth_date"), F.lit(CHECK_NAMES[1])),
            F.when(~F.col("has_prediction"), F.lit(CHECK_NAMES[2])),
            F.when(F.col("conflicted"), F.lit(CHECK_NAMES[3]))))
        flagged = checked.withColumn("reasons", reasons)
        flagged.persist()
        try:
            write_epoch(flagged.where(F.size("reasons") == 0).select("record_id", *schemas.USER_COLUMNS),
                        sink, epoch_id)
            write_epoch(flagged.where(F.size("reasons") > 0).select("record_id", "reasons"),
                        quarantine, epoch_id)
        finally:
            flagged.unpersist()

    run_until_caught_up(records.writeStream.foreachBatch(record_writer(process, f"{sink}-seen")), checkpoint)


# --- hourly counts -----------------------------------------------------------------------

FIRST_DELIVERY = T.StructType([T.StructField("record_id", T.LongType()),
                               T.StructField("arrived_at", T.TimestampType()),
                               T.StructField("batch_id", T.LongType()),
                               T.StructField("seq", T.IntegerType()),
                               T.StructField("fetched_at", T.TimestampType()),
                               T.StructField("country", T.StringType())])


def _first_deliveries(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct("arrived_at", "batch_id", "seq", "fetched_at", "country")).alias("f")
    return rows.groupBy("record_id").agg(first).select("record_id", "f.*")


def stream_hourly_record_counts(records: DataFrame, sink: str, checkpoint: str,
                                grace_hours: int = 24, bounded_state: bool = False) -> None:
    """Collect the first delivery of each record for :func:`hourly_counts_result`.

    Each micro-batch adds the earliest delivery it holds of each record; the first
    of all is settled when the counts are read.  So no state is kept, and copies
    that differ or arrive out of order can't change which one counts.

    With ``bounded_state``, deliveries past their grace and copies within a
    watermark on the fetch time are dropped on the stream, which keeps the sink
    small where copies are frequent and alike.
    """
    rows = records.select("record_id", "arrived_at", "batch_id", "seq", "fetched_at", F.col("user.location.country").alias("country"))
    if bounded_state:
        rows = (rows.where(_in_time(grace_hours)).withWatermark("fetched_at", f"{grace_hours + 1} hours")
                .dropDuplicatesWithinWatermark(["record_id"]))

    def process(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(_first_deliveries(batch), sink, epoch_id)

    run_until_caught_up(rows.writeStream.foreachBatch(process), checkpoint)


def _in_time(grace_hours: int) -> Column:
    """Whether a delivery arrived within the grace after the end of its hour of fetching."""
    end = F.date_trunc("hour", "fetched_at") + F.make_dt_interval(hours=F.lit(grace_hours + 1))
    return F.col("arrived_at") <= end


def hourly_counts_result(spark: SparkSession, sink: str, grace_hours: int = 24) -> DataFrame:
    """Records per UTC fetch hour and country, each once, if its first delivery was in time."""
    start = F.date_trunc("hour", "fetched_at")
    return (_first_deliveries(read_epochs(spark, sink, FIRST_DELIVERY)).where(_in_time(grace_hours))
            .groupBy(start.alias("window_start"), "country").agg(F.count(F.lit(1)).alias("records"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "country", "records"))


# --- hourly counts with a watermark ----------------------------------------------------------

FETCHED = T.StructType([T.StructField("record_id", T.LongType()),
                        T.StructField("fetched_at", T.TimestampType()),
                        T.StructField("country", T.StringType())])
WINDOW_COUNT = T.StructType([T.StructField("window_start", T.TimestampType()),
                             T.StructField("window_end", T.TimestampType()),
                             T.StructField("country", T.StringType()),
                             T.StructField("records", T.LongType())])


def grace_seconds(records: DataFrame) -> int:
    """One second more than any record of the arrival report was late."""
    longest = late_arrival_report(records).agg(F.max("max_lag_seconds")).first()[0]
    return max(longest or 0, 0) + 1


def stream_late_arrival_watermark(records: DataFrame, grace: int, folder: str) -> None:
    """Count records per hour of fetching and country on the stream, in windows that stay open for ``grace`` seconds.

    A first stream reduces deliveries to one per record; a second one holds the windows
    in its state and drops those that the watermark has passed.  Everything lies in
    ``folder``: the first deliveries, the counts as they change, and both checkpoints.
    """
    def keep_new(firsts: DataFrame, epoch_id: int) -> None:
        # The second stream may have read this epoch already, so a replay must not write it again.
        if not exists(firsts.sparkSession, f"{folder}/first/epoch={epoch_id}/_SUCCESS"):
            write_epoch(firsts.select("record_id", "fetched_at", F.col("p_country").alias("country")), f"{folder}/first", epoch_id)

    def keep_counts(counts: DataFrame, epoch_id: int) -> None:
        write_epoch(counts, f"{folder}/counts", epoch_id)

    run_until_caught_up(records.writeStream.foreachBatch(record_writer(keep_new, f"{folder}/seen", ["p_country"])), f"{folder}/checkpoint-first")
    firsts = read_stream(records.sparkSession, f"{folder}/first", FETCHED)
    hour = F.window("fetched_at", "1 hour")
    counts = (firsts.withWatermark("fetched_at", f"{grace} seconds").groupBy(hour.alias("hour"), "country")
              .agg(F.count(F.lit(1)).alias("records"))
              .select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "country", "records"))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(keep_counts), f"{folder}/checkpoint-counts")


def watermark_counts_result(spark: SparkSession, folder: str) -> DataFrame:
    """The latest count of every window and country."""
    latest = F.max_by("records", "epoch").alias("records")
    return (read_epochs(spark, f"{folder}/counts", WINDOW_COUNT).groupBy("window_start", "window_end", "country").agg(latest))


# --- running prediction accuracy ---------------------------------------------------------

ACCURACY_PART = T.StructType([T.StructField("country", T.StringType()),
                              T.StructField("total_records", T.LongType()),
                              T.StructField("correct_predictions", T.LongType())])


def stream_prediction_accuracy(records: DataFrame, lookup: DataFrame, sink: str, checkpoint: str) -> None:
    """Per-country accuracy counts of the records that each micro-batch brings for the first time."""
    def process(firsts: DataFrame, epoch_id: int) -> None:
        rows = (firsts.select("record_id", F.col("p_first").alias("first_name"),
                             F.col("p_last").alias("last_name"), F.col("p_gender").alias("gender"),
                             F.col("p_country").alias("country"))
                .join(lookup, PAIR, "left")
                .where(F.col("gender").isNotNull() & F.col("predicted_gender").isNotNull()))
        write_epoch(rows.groupBy("country").agg(
            F.count(F.lit(1)).alias("total_records"),
            count_where(same_label("gender", "predicted_gender")).alias("correct_predictions")),
            sink, epoch_id)

    fields = ["p_first", "p_last", "p_gender", "p_country"]
    run_until_caught_up(records.writeStream.foreachBatch(record_writer(process, f"{sink}-seen", fields)), checkpoint)


def prediction_accuracy_result(spark: SparkSession, sink: str) -> DataFrame:
    """The accuracy report over everything the stream has counted so far."""
    totals = (read_epochs(spark, sink, ACCURACY_PART).groupBy("country")
              .agg(F.sum("total_records").cast("bigint").alias("total_records"),
                   F.sum("correct_predictions").cast("bigint").alias("correct_predictions")))
    return (totals.select("country", "total_records", "correct_predictions",
                          (F.col("total_records") - F.col("correct_predictions")).alias("incorrect_predictions"),
                          round_ratio(F.col("correct_predictions") * 100, "total_records")
                          .alias("prediction_accuracy_percent"))
            .orderBy(F.desc("prediction_accuracy_percent")))


# --- newest prediction per name pair -----------------------------------------------------

LATEST = T.StructType([*[T.StructField(c, T.StringType()) for c in PAIR],
                       T.StructField("predicted_gender", T.StringType()),
                       T.StructField("predicted_gender_score", T.DoubleType()),
                       T.StructField("predicted_gender_probabilityCalibrated", T.DoubleType()),
                       T.StructField("response_id", T.LongType()),
                       T.StructField("requested_at", T.TimestampType())])


def _newest_per_pair(df: DataFrame) -> DataFrame:
    newest = F.max(F.struct("requested_at", "response_id", *ANSWER)).alias("n")
    return (df.groupBy(*PAIR).agg(newest)
            .select(*PAIR, *[F.col(f"n.{c}").alias(c) for c in ANSWER],
                    F.col("n.response_id").alias("response_id"),
                    F.col("n.requested_at").alias("requested_at")))


def stream_prediction_lookup(responses: DataFrame, table: str, checkpoint: str, buckets: int | None = None) -> None:
    """Upsert the newest usable answer per name pair into ``table`` as responses arrive.

    Each micro-batch adds its newest answer per pair (latest requested_at, then
    highest response_id) in a folder of its own, in ``buckets`` files if given; a
    replay replaces that folder.  Stored answers are never touched, so the table is
    whole wherever the stream stops.  :func:`prediction_lookup_result` settles the
    newest answer over all micro-batches, whatever order they came in.
    """
    def process(batch: DataFrame, epoch_id: int) -> None:
        newest = _newest_per_pair(usable_responses(batch))
        write_epoch(newest.repartition(buckets, *PAIR) if buckets else newest, table, epoch_id)

    run_until_caught_up(responses.writeStream.foreachBatch(process), checkpoint)


def prediction_lookup_result(spark: SparkSession, table: str) -> DataFrame:
    """The upserted lookup table: one row per name pair."""
    return _newest_per_pair(read_epochs(spark, table, LATEST))
