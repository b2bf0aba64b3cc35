"""One version of the people table for every load run.

The checks of all runs are computed together, and the rows of all runs that pass are
written in one job, a folder for each run.  The runs then switch the table one after
the other, each with its own line in the table's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from personae import schemas
from personae.operators.enrich import pair_status
from personae.plans.loads import checked_rows
from personae.session import fresh_name, shared_dir
from personae.sources import table_store
from personae.sources.payloads import classify_payloads, element_leaves, payload_elements
from personae.sources.storage import delete_own, stage_at

RUN_KEYS = ["batch_id", "loaded_at"]
# An entry of the log takes a store about as long for many versions as for one.
LOGGED_TOGETHER = 100


def run_outcomes(classified: DataFrame, checked: DataFrame) -> DataFrame:
    """``batch_id``, ``loaded_at``, ``records`` and ``outcome`` of every load run.

    ``classified`` has a row for each payload, ``checked`` one for each person with its flags.
    """
    bad = F.col("has_missing") | F.col("bad_birth_date") | ~F.col("has_prediction") | F.col("conflicted")
    people = checked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"), F.max(bad.cast("int")).alias("bad_people"))
    runs = classified.groupBy("batch_id").agg(F.max("fetched_at").alias("loaded_at"), F.count("reason").alias("bad_payloads"))
    failed = (F.col("bad_payloads") > 0) | (F.coalesce("bad_people", F.lit(0)) > 0)
    records = F.coalesce("records", F.lit(0)).cast("bigint")
    return (runs.join(people, "batch_id", "left")
            .select(*RUN_KEYS, records.alias("records"),
                    F.when(failed, "failed").when(records == 0, "empty").otherwise("published").alias("outcome")))


def _load_name(batch_id: int) -> str:
    return f"run {batch_id}"


def load_runs(payloads: DataFrame, responses: DataFrame, table: str, root: str) -> list[table_store.Version]:
    """Load every run that isn't in the table's log yet, in order of its latest payload; return all versions.

    A run that fails a check, or holds nobody, makes no version.  A call that breaks off
    leaves the versions logged so far; the next one goes on after them.
    """
    spark = payloads.sparkSession
    scratch = f"{shared_dir(spark)}/personae/staging/{fresh_name('load-runs')}"
    try:
        classified = stage_at(classify_payloads(payloads, ["payload_id", "batch_id", "fetched_at"]), f"{scratch}/payloads")
        keep = ["payload_id", "batch_id"]
        leaves = element_leaves(payload_elements(classified, keep), keep)
        checked = stage_at(checked_rows(leaves, pair_status(responses, scratch), ["batch_id"]), f"{scratch}/checked")
        # One row for each run.
        passed = (run_outcomes(classified, checked).where("outcome = 'published'").orderBy("loaded_at", "batch_id")
                  .select("batch_id", F.date_format("loaded_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("loaded_at")).collect())
        loaded = {version.load for version in table_store.versions(spark, root, table)}
        new = [run for run in passed if _load_name(run["batch_id"]) not in loaded]
        if new:
            wanted = spark.createDataFrame([(run["batch_id"],) for run in new], "batch_id bigint")
            folder = table_store.new_version_path(root, table)
            # Each task puts its files in place itself; nothing reads the folder before its versions are logged.
            (checked.join(wanted, "batch_id", "left_semi").select("batch_id", *schemas.USER_COLUMNS)
             .hint("rebalance", "batch_id").write.partitionBy("batch_id")
             .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(folder))
            rows = spark.read.schema(f"{schemas.ddl(schemas.USERS)}, batch_id bigint").parquet(folder)
            stored = {r["batch_id"]: r["count"] for r in rows.groupBy("batch_id").count().collect()}
            made = [table_store.Version(0, f"{folder}/batch_id={run['batch_id']}", stored[run["batch_id"]],
                                        _load_name(run["batch_id"]), run["loaded_at"]) for run in new]
            for i in range(0, len(made), LOGGED_TOGETHER):
                table_store.log_versions(spark, root, table, made[i:i + LOGGED_TOGETHER])
    finally:
        delete_own(spark, scratch)
    return table_store.versions(spark, root, table)


LISTED = "version int, batch_id bigint, loaded_at string, rows_saved bigint"


def listed_versions(spark: SparkSession, versions: list[table_store.Version]) -> DataFrame:
    """``version``, ``batch_id``, ``loaded_at`` and ``rows_saved`` of versions that load runs made."""
    rows = [(v.number, int(v.load.removeprefix("run ")), v.loaded_at, v.rows) for v in versions]
    return spark.createDataFrame(rows, LISTED).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
