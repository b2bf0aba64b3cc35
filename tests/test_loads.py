"""All-or-nothing loads: every failure keeps the old table; a good batch replaces it."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from personae import schemas
from personae.plans import jobs, loads
from personae.session import shared_dir, workspace
from personae.sources import table_store
from personae.sources.payloads import read_person_batches
from tests.payload_samples import answer, body, payload_rows, person, response_rows
from tests.test_ingest import records_frame

OLD_ROW = tuple(["Old", "Row"] + [None] * 18)


@pytest.fixture
def table(spark, scratch_dir):
    name = f"loadtest.users_{uuid.uuid4().hex[:8]}"
    table_store.publish(spark.createDataFrame([OLD_ROW], schemas.USERS), name, scratch_dir, schemas.USERS)
    return name


def payloads(spark, bodies, status=200):
    return spark.createDataFrame(payload_rows(bodies, status), schemas.PAYLOADS)


def responses(spark, items):
    return spark.createDataFrame(response_rows(items), schemas.NAME_RESPONSES)


GOOD_ANSWERS = [("Ana", "Ames", 200, answer("Ana", "Ames")), ("Bo", "Beck", 200, answer("Bo", "Beck", "male"))]


def run(spark, table, root, bodies, answers=GOOD_ANSWERS, status=200):
    out = loads.load_users(payloads(spark, bodies, status), responses(spark, answers), table, root)
    return out.first().asDict()


def table_rows(spark, table):
    return sorted(map(tuple, spark.table(table).collect()), key=str)


# Made-up failing inputs: error statuses, a truncated body, missing fields and bad answers.
FAILURES = [
    ("bad status", [body(person())], GOOD_ANSWERS, 503, "bad_payloads"),
    ("unreadable", ['{"results": [', body(person())], GOOD_ANSWERS, 200, "bad_payloads"),
    ("missing street", [body(person(drop=["location.street"]))], GOOD_ANSWERS, 200, "records_missing_fields"),
    ("body without score",
     [body(person())], [("Ana", "Ames", 200, '{"likelyGender": "female", "probabilityCalibrated": 0.9}')],
     200, "unenriched_records"),
    ("rate limited", [body(person())], [("Ana", "Ames", 429, "Too Many Requests")], 200, "unenriched_records"),
    ("timeout", [body(person())], [("Ana", "Ames", None, None)], 200, "unenriched_records"),
    ("bad date", [body(person(dob="not-a-date"))], GOOD_ANSWERS, 200, "bad_birth_dates"),
    ("conflict", [body(person())],
     [("Ana", "Ames", 200, answer("Ana", "Ames", "female")), ("Ana", "Ames", 200, answer("Ana", "Ames", "male"))],
     200, "conflicting_pairs"),
]


@pytest.mark.parametrize("case,bodies,answers,status,counter", FAILURES, ids=[f[0] for f in FAILURES])
def test_failed_load_keeps_table(spark, table, scratch_dir, case, bodies, answers, status, counter):
    before = table_rows(spark, table)
    location = table_store.table_location(spark, table)
    out = run(spark, table, scratch_dir, bodies, answers, status)
    assert out["outcome"] == "failed"
    assert out[counter] >= 1
    assert out["rows_saved"] == 0 and out["columns_saved"] == 0
    assert table_store.table_location(spark, table) == location
    assert table_rows(spark, table) == before


def test_empty_batch_keeps_table(spark, table, scratch_dir):
    before = table_rows(spark, table)
    out = run(spark, table, scratch_dir, [body()])
    assert out["outcome"] == "empty" and out["records_fetched"] == 0
    assert table_rows(spark, table) == before


def test_empty_batch_creates_missing_table(spark, scratch_dir):
    name = f"loadtest.fresh_{uuid.uuid4().hex[:8]}"
    out = run(spark, name, scratch_dir, [body()])
    assert out["outcome"] == "empty"
    assert spark.table(name).count() == 0
    assert spark.table(name).columns == schemas.USER_COLUMNS


def test_good_batches_replace_table(spark, table, scratch_dir):
    out = run(spark, table, scratch_dir, [body(person(), person(first="Bo", last="Beck"), person())])
    assert out == {"outcome": "published", "records_fetched": 3, "records_enriched": 3, "rows_saved": 3,
                   "columns_saved": 20, "bad_payloads": 0, "records_missing_fields": 0,
                   "bad_birth_dates": 0, "conflicting_pairs": 0, "unenriched_records": 0}
    rows = spark.table(table).collect()
    assert len(rows) == 3 and {r.first_name for r in rows} == {"Ana", "Bo"}
    assert {r.predicted_gender for r in rows} == {"female", "male"}
    assert spark.table(table).columns == schemas.USER_COLUMNS
    out = run(spark, table, scratch_dir, [body(person(first="Bo", last="Beck"))])
    assert out["rows_saved"] == 1
    assert [r.first_name for r in spark.table(table).collect()] == ["Bo"]


def test_load_from_records(spark, table, scratch_dir):
    recs = records_frame(spark, [(1, 0, person()), (1, 9, person()), (2, 0, person(first="Bo", last="Beck"))])
    out = loads.load_users_from_records(recs, responses(spark, GOOD_ANSWERS), table, scratch_dir).first()
    assert (out.outcome, out.records_fetched, out.rows_saved, out.bad_payloads) == ("published", 2, 2, 0)
    assert spark.table(table).count() == 2


def test_batch_history_appends_once(spark, scratch_dir):
    recs = records_frame(spark, [(1, 0, person()), (2, 0, person(first="Bo", last="Beck")),
                                 (3, 0, person(dob="not-a-date"))])
    recs = recs.withColumn("batch_id", F.when(F.col("record_id") == 3, 2).otherwise(1).cast("bigint"))
    hist, quar = f"{scratch_dir}/history", f"{scratch_dir}/quarantine"
    first = {r.batch_id: (r.outcome, r.rows_appended, r.reasons)
             for r in loads.append_batch_history(recs, responses(spark, GOOD_ANSWERS), hist, quar).collect()}
    assert first == {1: ("appended", 2, []), 2: ("rejected", 0, ["bad_birth_dates"])}
    again = loads.append_batch_history(recs, responses(spark, GOOD_ANSWERS), hist, quar).collect()
    assert {r.batch_id: r.outcome for r in again} == {1: "appended", 2: "rejected"}
    stored = spark.read.parquet(hist)
    assert stored.count() == 2
    assert "login" not in stored.columns and set(schemas.USER_COLUMNS) <= set(stored.columns)


def test_upsert_by_email(spark, scratch_dir):
    name = f"loadtest.upsert_{uuid.uuid4().hex[:8]}"
    existing = [tuple(["Ana", "Old", None, None, " ANA@example.com "] + [None] * 15),
                tuple(["Keep", "Me", None, None, "keep@example.com"] + [None] * 15),
                tuple(["No", "Mail"] + [None] * 18), tuple(["No", "Mail"] + [None] * 18)]
    table_store.publish(spark.createDataFrame(existing, schemas.USERS), name, scratch_dir, schemas.USERS)
    recs = records_frame(spark, [(1, 0, person(last="First")), (2, 0, person(last="Ames"))])
    recs = recs.withColumn("fetched_at", F.when(F.col("record_id") == 2, F.col("fetched_at") + F.expr("INTERVAL 1 DAY"))
                           .otherwise(F.col("fetched_at")))
    lookup = spark.createDataFrame([("Ana", "Ames", "female", 30.0, 0.95)],
                                   "first_name string, last_name string, predicted_gender string, "
                                   "predicted_gender_score double, predicted_gender_probabilityCalibrated double")
    merged = loads.upsert_people_by_email(spark.table(name), recs, lookup, name, scratch_dir)
    rows = merged.collect()
    assert len(rows) == 4
    ana = [r for r in rows if r.email == "ana@example.com"]
    assert len(ana) == 1 and ana[0].last_name == "Ames" and ana[0].predicted_gender == "female"
    assert sum(r.first_name == "No" for r in rows) == 2
    assert spark.table(name).count() == 4


def test_checked_records_same_either_way(spark, small_dir):
    from personae.operators.enrich import pair_status
    from personae.sources import tables
    records = tables.read_records(spark, small_dir)
    status = pair_status(tables.read_name_responses(spark, small_dir))
    broadcast = loads.checked_records(records, status, ["record_id"])
    keyed = loads.checked_records(records, status, ["record_id"], max_broadcast_bytes=0)
    assert sorted(map(tuple, broadcast.collect()), key=str) == sorted(map(tuple, keyed.collect()), key=str)


def test_load_removes_only_its_own_intermediates(spark, table, scratch_dir):
    staging = os.path.join(shared_dir(spark).replace("file:", ""), "personae", "staging")
    before = set(os.listdir(staging)) if os.path.isdir(staging) else set()
    out = run(spark, table, scratch_dir, [body(person())])
    after = set(os.listdir(staging)) if os.path.isdir(staging) else set()
    assert out["outcome"] == "published"
    assert not any(name.startswith("load-users-") for name in after - before)
    assert before <= after
    assert os.path.isdir(table_store.table_location(spark, table).replace("file:", ""))


# Made-up bodies that hold a readable object but aren't one.
@pytest.mark.parametrize("text", ['{"results": []} trailing', "{'results': []}", '{"results": []}, {"a": 1}',
                                  '] {"results": []}', '{"results": []}{}'])
def test_text_around_an_object_is_unreadable(spark, table, scratch_dir, text):
    out = run(spark, table, scratch_dir, [text, body(person())])
    assert (out["outcome"], out["bad_payloads"]) == ("failed", 1)
    assert table_rows(spark, table) == [OLD_ROW]


def test_numbers_keep_their_text(spark):
    raw = body(person(postcode=1, number=2)).replace('"postcode": 1', '"postcode": 4021.50').replace('"number": 2', '"number": 1e3')
    for text in (raw, raw.replace('"results": [', '"results": ["no person", ')):
        row = [r for r in read_person_batches(payloads(spark, [text])).collect() if r.first_name][0]
        assert (row.postcode, row.address) == ("4021.50", "1e3 Elm Road")


def test_late_record_joins_its_run_once(spark, scratch_dir):
    recs = records_frame(spark, [(i, 0, person()) for i in range(1, 9)])
    recs = recs.withColumn("batch_id", F.col("record_id") % 4)
    hist, quar = f"{scratch_dir}/history", f"{scratch_dir}/quarantine"
    answers = responses(spark, GOOD_ANSWERS)
    loads.append_batch_history(recs.where("record_id != 5"), answers, hist, quar)
    for _ in range(2):
        summary = loads.append_batch_history(recs, answers, hist, quar).collect()
        stored = spark.read.parquet(hist)
        assert sorted(r.record_id for r in stored.collect()) == list(range(1, 9))
        assert {r.batch_id: r.rows_appended for r in summary} == {0: 2, 1: 2, 2: 2, 3: 2}
    # One folder for each call that had something to add, not one for each run.
    assert len([d for d in os.listdir(hist) if d.startswith("added=")]) == 2


def test_failed_merge_keeps_the_old_table(spark, table, scratch_dir):
    recs = records_frame(spark, [(1, 0, person())])
    broken = F.udf(lambda x: 1 / 0, "string")
    lookup = spark.createDataFrame([("Ana", "Ames", "female", 30.0, 0.95)], "first_name string, last_name string, "
                                   "predicted_gender string, predicted_gender_score double, "
                                   "predicted_gender_probabilityCalibrated double")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        loads.upsert_people_by_email(spark.table(table), recs, lookup.withColumn("predicted_gender", broken("first_name")),
                                     table, scratch_dir)
    assert table_rows(spark, table) == [OLD_ROW]


def test_upsert_keeps_rows_published_before_and_a_later_session_finds_them(spark, own_dir):
    table = jobs.published_table(spark, own_dir, "upsert")
    root = f"{workspace(spark, own_dir)}/tables"
    before = spark.table(table)
    table_store.publish(before.unionByName(spark.createDataFrame([OLD_ROW], schemas.USERS)), table, root, schemas.USERS)
    merged = jobs.upsert_people_by_email(spark, own_dir)
    assert merged.where("first_name = 'Old' and last_name = 'Row'").count() == 1
    # A new session starts without the catalog entry.
    spark.sql(f"DROP TABLE {table}")
    assert spark.table(jobs.published_table(spark, own_dir, "upsert")).count() == merged.count()
