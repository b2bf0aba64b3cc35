"""Stream jobs run over a data folder, as functions of ``(spark, data_dir)``.

Each call watches the folder's landing table, processes everything
available, stops, and returns the sink's final content.  Sinks and
checkpoints live in a fresh folder of the workspace, so a call always
reports the whole stream; the stream functions themselves accept fixed
locations for a long-running, restartable deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from personae import schemas
from personae.operators.enrich import build_prediction_lookup, pair_status
from personae.session import apply_defaults, fresh_name, workspace
from personae.sources import tables
from personae.streaming import jobs, name_answers
from personae.streaming.sinks import read_epochs


def _buckets(spark: SparkSession) -> int:
    """Buckets for lookups joined by every micro-batch: one per shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _run_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    apply_defaults(spark)
    return f"{workspace(spark, data_dir)}/streams/{fresh_name(name)}"


def stream_records_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, data_dir, "records-to-users")
    status = pair_status(tables.read_name_responses(spark, data_dir), buckets=_buckets(spark))
    records = jobs.read_stream(spark, tables.stream_path(data_dir, "person_records"), schemas.RECORDS)
    jobs.stream_records_to_users(records, status, f"{run}/users", f"{run}/quarantine", f"{run}/checkpoint")
    return read_epochs(spark, f"{run}/users", jobs.USERS_WITH_ID).drop("epoch")


def stream_payloads_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, data_dir, "payloads-to-records")
    payloads = jobs.read_stream(spark, tables.stream_path(data_dir, "person_payloads"), schemas.PAYLOADS)
    jobs.stream_payloads_to_records(payloads, f"{run}/records", f"{run}/quarantine", f"{run}/checkpoint")
    return read_epochs(spark, f"{run}/records", jobs.flat_payload_schema()).drop("epoch")


def stream_hourly_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, data_dir, "hourly-counts")
    records = jobs.read_stream(spark, tables.stream_path(data_dir, "person_records"), schemas.RECORDS)
    jobs.stream_hourly_record_counts(records, f"{run}/counts", f"{run}/checkpoint")
    return jobs.hourly_counts_result(spark, f"{run}/counts")


def stream_late_arrival_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, data_dir, "late-arrival-watermark")
    grace = jobs.grace_seconds(tables.read_records(spark, data_dir))
    records = jobs.read_stream(spark, tables.stream_path(data_dir, "person_records"), schemas.RECORDS)
    jobs.stream_late_arrival_watermark(records, grace, run)
    return jobs.watermark_counts_result(spark, run)


def stream_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, data_dir, "prediction-accuracy")
    lookup = build_prediction_lookup(tables.read_name_responses(spark, data_dir), buckets=_buckets(spark))
    records = jobs.read_stream(spark, tables.stream_path(data_dir, "person_records"), schemas.RECORDS)
    jobs.stream_prediction_accuracy(records, lookup,
                                    f"{run}/accuracy", f"{run}/checkpoint")
    return jobs.prediction_accuracy_result(spark, f"{run}/accuracy")


def stream_prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, data_dir, "prediction-lookup")
    responses = jobs.read_stream(spark, tables.stream_path(data_dir, "name_responses"),
                                 schemas.NAME_RESPONSES)
    jobs.stream_prediction_lookup(responses, f"{run}/lookup", f"{run}/checkpoint")
    return jobs.prediction_lookup_result(spark, f"{run}/lookup")


def stream_join_name_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, data_dir, "name-answers")
    records = jobs.read_stream(spark, tables.stream_path(data_dir, "person_records"), schemas.RECORDS)
    responses = jobs.read_stream(spark, tables.stream_path(data_dir, "name_responses"), schemas.NAME_RESPONSES)
    name_answers.stream_join_name_answers(records, responses, run)
    return name_answers.answered_records(spark, run)
