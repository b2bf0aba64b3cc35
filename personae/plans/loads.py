"""All-or-nothing loads of the people table, per-run history, and upserts.

A load flattens the batch, decodes and stages the prediction lookup, joins
the two, and stages the result together with every check flag in the
shared folder.  The checks are then counted from the staged rows; only if
all pass are the 20 columns written as a new table version and the table
switched to it.  The JSON is parsed once, and a failure at any step leaves
the published table exactly as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from personae import schemas
from personae.functions.columns import count_where, normalise_email
from personae.operators.enrich import ANSWER, PAIR, pair_status, with_pair_status
from personae.session import fresh_name, shared_dir
from personae.sources import table_store
from personae.sources.payloads import classify_payloads, element_leaves, payload_elements
from personae.sources.records import (bad_birth_date, distinct_record_leaves, missing_paths,
                                      person_columns)
from personae.sources.storage import delete_own, exists, size_in_bytes, stage, stage_at

SUMMARY = ("outcome string, records_fetched bigint, records_enriched bigint, rows_saved bigint, "
           "columns_saved bigint, bad_payloads bigint, records_missing_fields bigint, "
           "bad_birth_dates bigint, conflicting_pairs bigint, unenriched_records bigint")


# Compressed size of a pair table that every task may hold.
BROADCAST_MAX_BYTES = 32 << 20


def checked_rows(leaves: DataFrame, status: DataFrame, keep: list[str]) -> DataFrame:
    """Person rows with the 20 table columns and every record-level check flag."""
    rows = leaves.select(*keep, *person_columns(),
                         (F.size(missing_paths()) > 0).alias("has_missing"),
                         bad_birth_date().alias("bad_birth_date"))
    return with_pair_status(rows, status).select(
        *keep, *schemas.PERSON_COLUMNS, *ANSWER, "has_missing", "bad_birth_date",
        "has_prediction", "conflicted")


def checked_records(records: DataFrame, status: DataFrame, keep: list[str],
                    max_broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """:func:`checked_rows` for landed records, de-duplicated by record_id.

    ``status`` is the staged pair table.  When its files are within
    ``max_broadcast_bytes`` it is broadcast and the rows never move for the
    join.  Beyond that, only (record_id, name pair) keys go through the join
    with the pair table; the answers come back by record_id, and the full
    rows, already hash-partitioned by record_id by the de-duplication, join
    them without moving again.  Either way full rows cross the network once.
    """
    if size_in_bytes(status) <= max_broadcast_bytes:
        return checked_rows(distinct_record_leaves(records), F.broadcast(status), keep)
    leaves = distinct_record_leaves(records)
    # A narrow de-duplication (ids and names only) feeds the pair join.
    keys = distinct_record_leaves(records, ["p_first", "p_last"]).select(
        "record_id", F.col("p_first").alias("first_name"), F.col("p_last").alias("last_name"))
    answers = with_pair_status(keys, status).select("record_id", *ANSWER, "has_prediction", "conflicted")
    rows = leaves.select(*keep, *person_columns(),
                         (F.size(missing_paths()) > 0).alias("has_missing"),
                         bad_birth_date().alias("bad_birth_date"))
    return rows.join(answers, "record_id").select(
        *keep, *schemas.PERSON_COLUMNS, *ANSWER, "has_missing", "bad_birth_date",
        "has_prediction", "conflicted")


def _summary(spark: SparkSession, outcome: str, counts: dict, rows_saved: int) -> DataFrame:
    row = (outcome, counts["fetched"], counts["enriched"], rows_saved,
           20 if outcome == "published" else 0, counts["bad_payloads"], counts["missing"],
           counts["bad_dates"], counts["conflicting_pairs"], counts["unenriched"])
    return spark.createDataFrame([row], SUMMARY)


def _publish_checked(spark: SparkSession, staged: DataFrame, bad_payloads: int, table: str,
                     root: str) -> DataFrame:
    c = staged.agg(
        F.count(F.lit(1)).alias("fetched"),
        count_where(F.col("has_prediction")).alias("enriched"),
        count_where(F.col("has_missing")).alias("missing"),
        count_where(F.col("bad_birth_date")).alias("bad_dates"),
        count_where(~F.col("has_prediction")).alias("unenriched")).first().asDict()
    c["conflicting_pairs"] = (staged.where("conflicted").select(*PAIR).distinct().count()
                              if c["fetched"] else 0)
    c["bad_payloads"] = bad_payloads
    failed = bad_payloads or c["missing"] or c["bad_dates"] or c["unenriched"] or c["conflicting_pairs"]
    if failed:
        return _summary(spark, "failed", c, 0)
    if c["fetched"] == 0:
        table_store.declare_table(spark, table, schemas.USERS, root)
        return _summary(spark, "empty", c, 0)
    table_store.publish(staged.select(*schemas.USER_COLUMNS), table, root, schemas.USERS)
    return _summary(spark, "published", c, c["fetched"])


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/personae/staging/{fresh_name(name)}"


def load_users(payloads: DataFrame, responses: DataFrame, table: str, root: str) -> DataFrame:
    """Load every saved person payload into ``table``, all or nothing; return the summary.

    Intermediate tables go to a folder of this run, removed once the summary
    is known (the published version lives under ``root``).
    """
    spark = payloads.sparkSession
    run = _run_folder(spark, "load-users")
    try:
        classified = stage(classify_payloads(payloads), "classified-payloads", run)
        bad_payloads = classified.where(F.col("reason").isNotNull()).count()
        status = pair_status(responses, run)
        leaves = element_leaves(payload_elements(classified)).withColumnRenamed("position", "pos")
        staged = stage(checked_rows(leaves, status, ["payload_id", "pos"]), "checked", run)
        return _publish_checked(spark, staged, bad_payloads, table, root)
    finally:
        delete_own(spark, run)


def load_users_from_records(records: DataFrame, responses: DataFrame, table: str,
                            root: str) -> DataFrame:
    """Load the distinct landed records into ``table``, all or nothing; return the summary."""
    spark = records.sparkSession
    run = _run_folder(spark, "load-records")
    try:
        status = pair_status(responses, run)
        staged = stage(checked_records(records, status, ["record_id"]), "checked", run)
        return _publish_checked(spark, staged, 0, table, root)
    finally:
        delete_own(spark, run)


HISTORY_COLUMNS = ["batch_id", "record_id", *schemas.USER_COLUMNS]
CHECK_NAMES = ["missing_fields", "bad_birth_dates", "unenriched", "conflicts"]


def _add_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Add the rows whose ``keys`` aren't at ``path`` yet, as one new folder there."""
    spark = rows.sparkSession
    if exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*keys), keys, "left_anti")
    if not rows.isEmpty():
        stage_at(rows.hint("rebalance"), f"{path}/added={fresh_name('rows')}")


def append_batch_history(records: DataFrame, responses: DataFrame, history_path: str,
                         quarantine_path: str) -> DataFrame:
    """Append each run that passes every check to the history table; quarantine the rest.

    Records already in the history are skipped one by one, so a re-run adds nothing
    and a record that lands late joins its run.  Each call adds one folder of few
    files, however many runs it holds; one that breaks off leaves no rows behind.
    """
    spark = records.sparkSession
    run = _run_folder(spark, "batch-history")
    try:
        status = pair_status(responses, run)
        checked = stage(checked_records(records, status, ["record_id", "batch_id"]), "checked", run)
        per_batch = checked.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.max(F.col("has_missing").cast("int")).alias("c0"),
            F.max(F.col("bad_birth_date").cast("int")).alias("c1"),
            F.max((~F.col("has_prediction")).cast("int")).alias("c2"),
            F.max(F.col("conflicted").cast("int")).alias("c3"))
        reasons = F.array_compact(F.array(*[F.when(F.col(f"c{i}") == 1, F.lit(n))
                                            for i, n in enumerate(CHECK_NAMES)]))
        # One row per run, kept beyond this call because the result reads it.
        per_run = stage(per_batch.select("batch_id", "records", reasons.alias("reasons")), "batch-checks")

        passing = per_run.where(F.size("reasons") == 0).select("batch_id")
        rows = checked.join(passing, "batch_id", "left_semi").select(*HISTORY_COLUMNS)
        _add_new(rows, history_path, ["batch_id", "record_id"])
        _add_new(per_run.where(F.size("reasons") > 0), quarantine_path, ["batch_id", "records", "reasons"])
    finally:
        delete_own(spark, run)
    ok = F.size("reasons") == 0
    return per_run.select(
        "batch_id", F.when(ok, "appended").otherwise("rejected").alias("outcome"),
        F.when(ok, F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("rows_appended"),
        "reasons")


def quarantine_by_reason(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Per load run and failed check, the distinct records a load would reject.

    A record failing several checks is counted under each of them; runs and
    checks without failures are absent.
    """
    status = pair_status(responses)
    checked = checked_records(records, status, ["record_id", "batch_id"])
    reasons = F.array_compact(F.array(
        F.when(F.col("has_missing"), F.lit(CHECK_NAMES[0])),
        F.when(F.col("bad_birth_date"), F.lit(CHECK_NAMES[1])),
        F.when(~F.col("has_prediction"), F.lit(CHECK_NAMES[2])),
        F.when(F.col("conflicted"), F.lit(CHECK_NAMES[3]))))
    return (checked.select("batch_id", F.explode(reasons).alias("reason"))
            .groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("records")))


def merged_people(users: DataFrame, records: DataFrame, lookup: DataFrame) -> DataFrame:
    """The people table with the newest landed version of each person (by normalised e-mail) merged in.

    Existing rows without a landed e-mail are kept unchanged (duplicates
    included); rows with one are replaced by the single newest landed row.
    """
    # The newest record per e-mail is chosen from narrow keys; only the
    # winners' full rows are then taken, in place, from the de-duplicated rows.
    keys = (distinct_record_leaves(records, ["p_email"])
            .where(F.col("p_email").isNotNull())
            .select("record_id", "fetched_at", normalise_email("p_email").alias("email")))
    winners = (keys.groupBy("email").agg(F.max(F.struct("fetched_at", "record_id")).alias("w"))
               .select(F.col("w.record_id").alias("record_id")))
    newest = (distinct_record_leaves(records).join(winners, "record_id", "left_semi")
              .select(*person_columns())
              .withColumn("email", normalise_email("email")))
    # Staged once: it feeds both the key filter and the merged table.
    source = stage(newest.join(lookup, PAIR, "left").select(*schemas.USER_COLUMNS), "upsert-source")
    existing = users.select(*schemas.USER_COLUMNS)
    key = normalise_email("email")
    kept_null = existing.where(F.col("email").isNull())
    incoming = source.select(F.col("email").alias("__k"))
    kept = (existing.where(F.col("email").isNotNull()).withColumn("__k", key)
            .join(incoming, "__k", "left_anti").drop("__k"))
    return kept_null.unionByName(kept).unionByName(source)


def upsert_people_by_email(users: DataFrame, records: DataFrame, lookup: DataFrame,
                           table: str, root: str) -> DataFrame:
    """Publish :func:`merged_people` as a new version of ``table``, with one switch."""
    path = table_store.publish(merged_people(users, records, lookup), table, root, schemas.USERS)
    return users.sparkSession.read.schema(schemas.USERS).parquet(path)
