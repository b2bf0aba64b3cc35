"""The log of published versions, writers that meet, and the jobs that change the people table."""

import datetime as dt
import os
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from personae import schemas
from personae.operators.report_counts import items_from_counts, report_counts
from personae.plans import jobs, people_table, run_versions
from personae.session import workspace
from personae.sources import table_store, tables
from tests.compare import same_rows, spark_rows
from tests.payload_samples import answer, body, payload_rows, person, response_rows
from tests.test_ingest import records_frame


def users(spark, *rows):
    """Made-up people given by some of their columns."""
    return spark.createDataFrame([tuple(row.get(c) for c in schemas.USER_COLUMNS) for row in rows], schemas.USERS)


GOOD = {"email": "a@x.test", "phone": "1", "latitude": "1.5", "longitude": "2"}


@pytest.fixture
def table():
    return f"versions.people_{uuid.uuid4().hex[:8]}"


def test_log_lists_versions_for_a_later_session(spark, table, scratch_dir):
    for i in range(1, 4):
        table_store.publish(users(spark, *[GOOD] * i), table, scratch_dir, schemas.USERS, load=f"load {i}")
    later = spark.newSession()
    found = table_store.versions(later, scratch_dir, table)
    assert [(v.number, v.rows, v.load) for v in found] == [(1, 1, "load 1"), (2, 2, "load 2"), (3, 3, "load 3")]
    assert [later.read.parquet(v.path).count() for v in found] == [1, 2, 3]


def test_a_later_writer_fails_instead_of_losing_rows(spark, table, scratch_dir):
    table_store.publish(users(spark, GOOD | {"first_name": "Ana", "last_name": "Ames"}), table, scratch_dir, schemas.USERS)
    people, base = people_table.current_people(spark, table, scratch_dir)
    # Another writer adds a row between this one's reading and publishing.
    table_store.publish(people.unionByName(users(spark, GOOD)), table, scratch_dir, schemas.USERS, base)
    with pytest.raises(table_store.TableChanged):
        table_store.publish(people.limit(0), table, scratch_dir, schemas.USERS, base)
    assert people_table.current_people(spark, table, scratch_dir)[0].count() == 2
    answers = spark.createDataFrame(response_rows([("Ana", "Ames", 200, answer("Ana", "Ames", "male"))]), schemas.NAME_RESPONSES)
    after = people_table.refresh_published_predictions(answers, table, scratch_dir)
    assert sorted(str(r.predicted_gender) for r in after.collect()) == ["None", "male"]


def test_of_many_writers_one_gets_each_version(spark, table, scratch_dir):
    won = []

    def write(i):
        try:
            table_store.log_version(spark, scratch_dir, table, f"/made-up/{i}", i, base=0)
            won.append(i)
        except table_store.TableChanged:
            pass
    threads = [threading.Thread(target=write, args=(i,)) for i in range(8)]
    [t.start() for t in threads]
    [t.join() for t in threads]
    assert len(won) == 1 and [v.rows for v in table_store.versions(spark, scratch_dir, table)] == won


def test_many_versions_share_an_entry_of_the_log(spark, table, scratch_dir):
    made_up = [table_store.Version(0, f"/made-up/{i}", i) for i in range(250)]
    table_store.log_version(spark, scratch_dir, table, "/made-up/first", 1)
    assert [v.number for v in table_store.log_versions(spark, scratch_dir, table, made_up)] == list(range(2, 252))
    # A writer that started from a version in the middle of an entry is too late as well.
    with pytest.raises(table_store.TableChanged):
        table_store.log_version(spark, scratch_dir, table, "/made-up/late", 1, base=100)
    table_store.log_version(spark, scratch_dir, table, "/made-up/last", 7, base=251)
    found = table_store.versions(spark, scratch_dir, table)
    assert [v.number for v in found] == list(range(1, 253)) and table_store.current_version(spark, scratch_dir, table) == found[-1]
    assert len([name for name in os.listdir(table_store.log_folder(scratch_dir, table)) if name.endswith(".json")]) == 3


def test_repair_publishes_table_and_quarantine_together(spark, table, scratch_dir):
    rows = [GOOD | {"email": "ANA@example.com", "last_name": "Kept"}, GOOD | {"email": "ANA@example.com", "last_name": "Kept"},
            GOOD | {"email": "nobody"}, GOOD | {"longitude": "200"}, GOOD | {"phone": "none"}]
    table_store.publish(users(spark, *rows), table, scratch_dir, schemas.USERS)
    recs = records_frame(spark, [(1, 0, person(last="Ames"))])
    repaired = people_table.repair_published_people(recs, table, scratch_dir).collect()
    assert [(r.first_name, r.last_name, r.nationality, r.birth_date, r.email) for r in repaired] == [
        ("Ana", "Kept", "NA", dt.date(1965, 3, 1), "ANA@example.com")]
    version = table_store.current_version(spark, scratch_dir, table)
    quarantine = spark.read.parquet(version.beside["quarantine"]).collect()
    assert sorted(r.reasons for r in quarantine) == [["bad_email"], ["bad_longitude"], ["no_number"]]
    again = people_table.repair_published_people(recs, table, scratch_dir)
    assert same_rows(spark_rows(again), [tuple(r) for r in repaired])[0]


def test_a_failed_repair_leaves_table_and_quarantine(spark, table, scratch_dir):
    table_store.publish(users(spark, GOOD), table, scratch_dir, schemas.USERS)
    before = table_store.versions(spark, scratch_dir, table)
    broken = records_frame(spark, [(1, 0, person(email="a@x.test"))]).withColumn(
        "user", F.col("user").withField("nat", F.udf(lambda x: 1 / 0, "string")("record_id")))
    with pytest.raises(Exception, match="ZeroDivisionError"):
        people_table.repair_published_people(broken, table, scratch_dir)
    assert table_store.versions(spark, scratch_dir, table) == before


def test_changes_lead_from_the_old_table_to_the_new(spark, own_dir):
    old = tables.read_users(spark, own_dir)
    changes = jobs.people_table_changes(spark, own_dir)
    new = jobs.upsert_people_by_email(spark, own_dir)
    copies = F.expr("explode(sequence(1L, copies))")
    added = changes.where("change = 'added'").withColumn("i", copies).select(*schemas.USER_COLUMNS)
    removed = changes.where("change = 'removed'").withColumn("i", copies).select(*schemas.USER_COLUMNS)
    ok, msg = same_rows(spark_rows(old.exceptAll(removed).unionByName(added)), spark_rows(new))
    assert ok and added.intersect(removed).count() == 0, msg
    assert people_table.table_changes(new, new).count() == 0


def test_snapshots_reach_from_the_first_to_the_last_arrival(spark, own_dir):
    time = lambda year: dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    ok, msg = same_rows(spark_rows(jobs.people_snapshot_as_of(spark, own_dir, time(2000))), spark_rows(tables.read_users(spark, own_dir)))
    assert ok, msg
    ok, msg = same_rows(spark_rows(jobs.people_snapshot_as_of(spark, own_dir, time(2100))), spark_rows(jobs.upsert_people_by_email(spark, own_dir)))
    assert ok, msg


def test_a_merged_persons_home_is_that_of_their_history(spark, own_dir):
    arrivals = sorted(r.arrived_at for r in tables.read_records(spark, own_dir).select("arrived_at").collect())
    as_of = arrivals[len(arrivals) // 2].replace(tzinfo=dt.timezone.utc)
    landed = tables.read_records(spark, own_dir).where(F.col("arrived_at") <= F.lit(as_of))
    history = jobs.people.people_change_history(landed).where("valid_to is null").select("email", "address", "phone", "cell", "postcode")
    people = jobs.people_snapshot_as_of(spark, own_dir, as_of).select("email", "address", "phone", "cell", "postcode")
    assert history.count() > 100 and history.exceptAll(people).count() == 0


def test_reports_of_a_later_session_see_the_merge(spark, own_dir):
    first = spark_rows(jobs.refresh_people_reports(spark, own_dir))
    table = jobs.published_table(spark, own_dir, "upsert")
    merged = spark.table(table)
    assert merged.count() != tables.read_users(spark, own_dir).count()
    # Another session starts without the catalog entry and finds the version in the log.
    spark.sql(f"DROP TABLE {table}")
    people, number = people_table.current_people(spark.newSession(), table, f"{workspace(spark, own_dir)}/tables")
    assert number == 1
    assert same_rows(spark_rows(items_from_counts(report_counts(people))), first)[0]


def test_runs_load_in_turn_and_only_once(spark, table, scratch_dir):
    good, bad = body(person(), person()), body(person(dob="not-a-date"))
    rows = payload_rows([good, bad, body(), body(person()), good, '{"results": ['])
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    # Runs 10 and 40 pass; 20 has a bad person, 30 is empty, and 50 has a broken body beside a good one.
    rows = [(i, run, n, day(d), st, text) for (i, _, n, _, st, text), run, d in zip(rows, [10, 20, 30, 40, 50, 50], [9, 2, 3, 4, 5, 6])]
    payloads = spark.createDataFrame(rows, schemas.PAYLOADS)
    answers = spark.createDataFrame(response_rows([("Ana", "Ames", 200, answer("Ana", "Ames"))]), schemas.NAME_RESPONSES)
    for _ in range(2):
        versions = run_versions.load_runs(payloads, answers, table, scratch_dir)
        listed = run_versions.listed_versions(spark, versions).collect()
        assert [(r.version, r.batch_id, r.rows_saved) for r in listed] == [(1, 40, 1), (2, 10, 2)]
    later = spark.createDataFrame([*rows, (9, 60, 1, day(20), 200, good)], schemas.PAYLOADS)
    versions = run_versions.load_runs(later, answers, table, scratch_dir)
    assert [v.load for v in versions] == ["run 40", "run 10", "run 60"]
    stored = spark.read.schema(schemas.USERS).parquet(versions[-1].path)
    assert stored.count() == 2 and stored.columns == schemas.USER_COLUMNS
