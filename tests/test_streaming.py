"""Streams: restart without loss or duplicates, and the same result as the batch jobs."""

import os

from pyspark.sql import functions as F

from personae import schemas
from personae.operators import enrich, reports
from personae.plans import jobs
from personae.sources import tables
from personae.streaming import jobs as S, name_answers as N, runs
from personae.streaming.sinks import read_epochs
from tests.compare import same_rows, spark_rows


def land_in_parts(spark, df, landing, parts):
    """Write ``df`` into ``landing`` as ``parts`` files, one folder write at a time."""
    n = df.count()
    ordered = df.withColumn("__i", F.monotonically_increasing_id())
    step = max(1, n // parts + 1)
    written = []
    rows = ordered.orderBy("__i").collect()
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if not chunk:
            continue
        spark.createDataFrame(chunk, ordered.schema).drop("__i").coalesce(1).write.mode("append").parquet(landing)
        written.append(i)
    return written


def replay_last_epoch(checkpoint):
    """Remove the last commit marker so a restart re-runs that micro-batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_records_to_users_restarts(spark, small_dir, scratch_dir):
    records = tables.read_records(spark, small_dir)
    status = enrich.pair_status(tables.read_name_responses(spark, small_dir))
    landing, sink, quarantine, ckpt = (f"{scratch_dir}/{x}" for x in ("landing", "users", "quarantine", "ckpt"))
    first_half = records.where(F.col("record_id") % 2 == 0)
    second_half = records.where(F.col("record_id") % 2 == 1)
    first_half.write.parquet(f"{landing}/part=1")
    stream = S.read_stream(spark, f"{landing}/*", schemas.RECORDS, max_files_per_trigger=1)
    S.stream_records_to_users(stream, status, sink, quarantine, ckpt)
    replay_last_epoch(ckpt)
    # Redelivered copies of already counted records arrive again with the second half.
    second_half.unionByName(first_half).write.parquet(f"{landing}/part=2")
    stream = S.read_stream(spark, f"{landing}/*", schemas.RECORDS, max_files_per_trigger=1)
    S.stream_records_to_users(stream, status, sink, quarantine, ckpt)

    users = read_epochs(spark, sink, S.USERS_WITH_ID).drop("epoch")
    bad = read_epochs(spark, quarantine, spark.createDataFrame([], S.QUARANTINE).schema)
    assert users.count() == users.select("record_id").distinct().count()
    assert bad.count() == bad.select("record_id").distinct().count()
    total = records.select("record_id").distinct().count()
    assert users.count() + bad.count() == total
    unenriched = jobs.find_unenriched(spark, small_dir).select("record_id")
    assert users.join(unenriched, "record_id").count() == 0


def test_payload_stream_equals_batch(spark, small_dir, scratch_dir):
    payloads = tables.read_payloads(spark, small_dir)
    land_in_parts(spark, payloads, f"{scratch_dir}/landing", 3)
    stream = S.read_stream(spark, f"{scratch_dir}/landing", schemas.PAYLOADS, max_files_per_trigger=1)
    S.stream_payloads_to_records(stream, f"{scratch_dir}/out", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt")
    replay_last_epoch(f"{scratch_dir}/ckpt")
    stream = S.read_stream(spark, f"{scratch_dir}/landing", schemas.PAYLOADS, max_files_per_trigger=1)
    S.stream_payloads_to_records(stream, f"{scratch_dir}/out", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt")
    got = read_epochs(spark, f"{scratch_dir}/out", S.flat_payload_schema()).drop("epoch")
    ok, msg = same_rows(spark_rows(got), spark_rows(jobs.read_person_batches(spark, small_dir)))
    assert ok, msg


def test_accuracy_and_lookup_streams_equal_batch(spark, small_dir):
    from personae.streaming import runs
    acc = runs.stream_prediction_accuracy(spark, small_dir)
    lookup = enrich.build_prediction_lookup(tables.read_name_responses(spark, small_dir))
    enriched = (enrich.enrich_records(tables.read_records(spark, small_dir), lookup)
                .join(jobs.flatten_records(spark, small_dir).select("record_id", "gender", "country"), "record_id"))
    ok, msg = same_rows(spark_rows(acc), spark_rows(reports.prediction_accuracy(enriched)))
    assert ok, msg
    ok, msg = same_rows(spark_rows(runs.stream_prediction_lookup(spark, small_dir)),
                        spark_rows(jobs.latest_prediction_per_name(spark, small_dir)))
    assert ok, msg


def test_hourly_counts_match_brute_force(spark, small_dir):
    from personae.streaming import runs
    got = {(r.window_start, r.country): r.records for r in runs.stream_hourly_record_counts(spark, small_dir).collect()}
    pdf = tables.read_records(spark, small_dir).select(
        "record_id", "fetched_at", "arrived_at", F.col("user.location.country").alias("country")).toPandas()
    first = pdf.sort_values("arrived_at").groupby("record_id").first().reset_index()
    first["start"] = first["fetched_at"].dt.floor("h")
    kept = first[first["arrived_at"] <= first["start"] + __import__("pandas").Timedelta(hours=25)]
    expected = kept.groupby(["start", "country"], dropna=False).size()
    exp = {(k[0].to_pydatetime().replace(tzinfo=None), None if k[1] != k[1] else k[1]): v
           for k, v in expected.items()}
    assert got == exp


def test_bounded_hourly_state_gives_the_same_counts(spark, small_dir, scratch_dir):
    stream = S.read_stream(spark, tables.stream_path(small_dir, "person_records"), schemas.RECORDS)
    S.stream_hourly_record_counts(stream, f"{scratch_dir}/a", f"{scratch_dir}/ca")
    stream = S.read_stream(spark, tables.stream_path(small_dir, "person_records"), schemas.RECORDS)
    S.stream_hourly_record_counts(stream, f"{scratch_dir}/b", f"{scratch_dir}/cb", bounded_state=True)
    ok, msg = same_rows(spark_rows(S.hourly_counts_result(spark, f"{scratch_dir}/a")),
                        spark_rows(S.hourly_counts_result(spark, f"{scratch_dir}/b")))
    assert ok, msg


def test_lookup_upsert_survives_replay_and_any_order(spark, small_dir, scratch_dir):
    responses = tables.read_name_responses(spark, small_dir)
    # Newest answers land first, so later micro-batches bring older ones.
    ordered = responses.orderBy(F.desc("requested_at"))
    land_in_parts(spark, ordered, f"{scratch_dir}/landing", 4)
    table, ckpt = f"{scratch_dir}/lookup", f"{scratch_dir}/ckpt"
    stream = S.read_stream(spark, f"{scratch_dir}/landing", schemas.NAME_RESPONSES, max_files_per_trigger=1)
    S.stream_prediction_lookup(stream, table, ckpt, buckets=4)
    replay_last_epoch(ckpt)
    stream = S.read_stream(spark, f"{scratch_dir}/landing", schemas.NAME_RESPONSES, max_files_per_trigger=1)
    S.stream_prediction_lookup(stream, table, ckpt, buckets=4)
    got = S.prediction_lookup_result(spark, table)
    assert got.count() == got.select("first_name", "last_name").distinct().count()
    ok, msg = same_rows(spark_rows(got), spark_rows(jobs.latest_prediction_per_name(spark, small_dir)))
    assert ok, msg


def test_payload_stream_quarantines_bad_payloads(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        return
    stream = S.read_stream(spark, tables.stream_path(d, "person_payloads"), schemas.PAYLOADS)
    S.stream_payloads_to_records(stream, f"{scratch_dir}/out", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt")
    bad = read_epochs(spark, f"{scratch_dir}/bad", S.PAYLOAD_QUARANTINE).drop("epoch")
    expected = jobs.find_bad_payloads(spark, d)
    assert expected.count() >= 1
    ok, msg = same_rows(spark_rows(bad), spark_rows(expected))
    assert ok, msg


def test_accuracy_counts_a_record_once_over_restarts(spark, data_root, scratch_dir):
    """Copies of a record that come with later files, or in a replay, never count again."""
    d = os.path.join(data_root, "odd")
    records = tables.read_records(spark, d)
    lookup = enrich.build_prediction_lookup(tables.read_name_responses(spark, d))
    landing, sink, ckpt = (f"{scratch_dir}/{x}" for x in ("landing", "accuracy", "ckpt"))

    def run():
        S.stream_prediction_accuracy(S.read_stream(spark, f"{landing}/*", schemas.RECORDS, max_files_per_trigger=1), lookup, sink, ckpt)
    records.coalesce(1).write.parquet(f"{landing}/part=1")
    run()
    once = spark_rows(S.prediction_accuracy_result(spark, sink))
    replay_last_epoch(ckpt)
    records.repartition(3).write.parquet(f"{landing}/part=2")
    run()
    ok, msg = same_rows(spark_rows(S.prediction_accuracy_result(spark, sink)), once)
    assert ok, msg


def test_watermark_counts_survive_restarts(spark, small_dir, scratch_dir):
    records = tables.read_records(spark, small_dir)
    landing, folder = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    grace = S.grace_seconds(records)

    def run():
        S.stream_late_arrival_watermark(S.read_stream(spark, landing, schemas.RECORDS, max_files_per_trigger=1), grace, folder)
    parts = records.orderBy("arrived_at").collect()
    half = len(parts) // 2
    for rows in (parts[:half], parts[half:], parts[:half]):
        spark.createDataFrame(rows, records.schema).coalesce(1).write.mode("append").parquet(landing)
        run()
        replay_last_epoch(f"{folder}/checkpoint-first")
        replay_last_epoch(f"{folder}/checkpoint-counts")
        run()
    got = S.watermark_counts_result(spark, folder)
    assert got.agg(F.sum("records")).first()[0] == records.select("record_id").distinct().count()
    assert got.count() == got.select("window_start", "country").distinct().count()


def test_name_answers_meet_records_in_any_order(spark, small_dir, scratch_dir):
    """Whichever stream runs ahead, and after restarts, replays and later copies, each record comes out once."""
    records, responses = tables.read_records(spark, small_dir), tables.read_name_responses(spark, small_dir)
    expected = spark_rows(runs.stream_join_name_answers(spark, small_dir))
    early = F.col("requested_at") < F.lit("2025-01-01")
    people, answers, folder = (f"{scratch_dir}/{x}" for x in ("people", "answers", "run"))

    def run():
        N.stream_join_name_answers(S.read_stream(spark, people, schemas.RECORDS), S.read_stream(spark, answers, schemas.NAME_RESPONSES), folder)
    records.where("arrived_at < '2024-06-01'").coalesce(1).write.parquet(people)
    responses.where(early).coalesce(1).write.parquet(answers)
    run()
    replay_last_epoch(f"{folder}/checkpoint-answered")
    records.coalesce(1).write.mode("append").parquet(people)
    run()
    waiting = N.waiting_records(spark, folder).count()
    responses.where(~early).coalesce(1).write.mode("append").parquet(answers)
    run()
    ok, msg = same_rows(spark_rows(N.answered_records(spark, folder)), expected)
    assert ok, msg
    named = spark_rows(enrich.record_names(records).where("first_name IS NOT NULL AND last_name IS NOT NULL"))
    assert N.waiting_records(spark, folder).count() == len(named) - len(expected) < waiting
