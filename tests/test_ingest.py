"""Reading payloads and landed records: flattening rules and the load checks."""

import datetime as dt
import json

from pyspark.sql import functions as F

from personae import schemas
from personae.sources import payloads as P
from personae.sources import records as R
from tests.payload_samples import body, payload_rows, person


def payloads(spark, bodies, status=200):
    return spark.createDataFrame(payload_rows(bodies, status), schemas.PAYLOADS)


def test_flatten_payload_record(spark):
    df = payloads(spark, [body(person())])
    (row,) = P.read_person_batches(df).collect()
    assert row.address == "12 Elm Road"
    assert row.postcode == "4021"
    assert row.birth_date == dt.date(1965, 3, 1)
    assert row.position == 0
    assert "login" not in str(row.asDict()) and "made-up-secret" not in str(row.asDict())


def test_birth_date_ignores_session_time_zone(spark):
    df = payloads(spark, [body(person(dob="1980-03-01T02:10:00.000Z"))])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert P.read_person_batches(df).first().birth_date == dt.date(1980, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_postcodes_names_and_duplicates_kept(spark):
    people = [person(postcode="E1 7AB"), person(postcode="00501"), person(first="Zoë", last="Фёдоров"),
              person(), person()]
    got = P.read_person_batches(payloads(spark, [body(*people)])).orderBy("position").collect()
    assert [r.postcode for r in got] == ["E1 7AB", "00501", "4021", "4021", "4021"]
    assert (got[2].first_name, got[2].last_name) == ("Zoë", "Фёдоров")
    assert len(got) == 5


def test_wrong_type_becomes_null_and_missing(spark):
    df = payloads(spark, [body(person(age="60"), person(drop=["location.street"]))])
    rows = P.read_person_batches(df).orderBy("position").collect()
    assert rows[0].age is None and rows[0].first_name == "Ana"
    assert rows[1].address is None
    leaves = P.payload_record_leaves(df).select("position", R.missing_paths().alias("m")).orderBy("position")
    assert [r.m for r in leaves.collect()] == [["dob.age"],
                                               ["location.street.number", "location.street.name"]]


def test_bad_payload_reasons(spark):
    # Made-up failed and corrupted response bodies (error page, truncated JSON, no results).
    bodies = [body(person()), "<html>busy</html>", '{"results": [{"name"', None, '{"error": "x"}',
              '{"results": null}', '{"results": "x"}', body()]
    status = [200, 503, 200, 200, 200, 200, 200, 200]
    got = {r.payload_id: r.reason for r in P.find_bad_payloads(payloads(spark, bodies, status)).collect()}
    assert got == {2: "status", 3: "unreadable", 4: "unreadable", 5: "no_results", 6: "no_results",
                   7: "no_results"}
    assert P.read_person_batches(payloads(spark, [body()])).count() == 0


def test_payload_count_and_type_drift(spark):
    df = payloads(spark, [body(person(), person(postcode="E1"))])
    got = P.payload_count_check(df).collect()
    assert [(r.requested, r.delivered) for r in got] == [(1, 2)]
    drift = {(r.path, r.json_type): r.elements for r in P.payload_type_drift(df).collect()}
    assert drift[("location.postcode", "number")] == 1
    assert drift[("location.postcode", "string")] == 1
    assert drift[("name.first", "string")] == 2


def records_frame(spark, items):
    """items: (record_id, arrived_offset_minutes, person dict or None)."""
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(rid, 1, rid, base, base + dt.timedelta(minutes=m), json.dumps(p) if p else None)
            for rid, m, p in items]
    raw = spark.createDataFrame(rows, "record_id bigint, batch_id bigint, seq int, fetched_at timestamp, "
                                      "arrived_at timestamp, u string")
    return raw.select(*[c for c in raw.columns if c != "u"],
                      F.from_json("u", schemas.PERSON).alias("user")).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.RECORDS.fields])


def test_records_checks(spark):
    recs = records_frame(spark, [
        (1, 0, person()), (1, 5, person()),  # a redelivery counts once
        (2, 0, person(dob="not-a-date")), (3, 0, person(dob="31/12/1980")), (4, 0, person(dob="")),
        (5, 0, person(dob="1980-02-30T00:00:00Z")), (6, 0, person(drop=["dob.date"])),
        (7, 0, None)])
    assert R.flatten_records(recs).count() == 7
    bad = {r.record_id: r.dob_date for r in R.find_bad_birth_dates(recs).collect()}
    assert bad == {2: "not-a-date", 3: "31/12/1980", 4: "", 5: "1980-02-30T00:00:00Z"}
    missing = {r.record_id: r.missing for r in R.find_missing_fields(recs).collect()}
    assert missing[6] == ["dob.date"]
    assert len(missing[7]) == 18 and missing[7][0] == "name.first"
    assert set(missing) == {6, 7}


def test_odd_elements_do_not_hide_neighbours(spark):
    # Made-up results array mixing a person with elements that are not objects.
    df = payloads(spark, [json.dumps({"results": [person(), 1, "x", None]})])
    rows = P.read_person_batches(df).orderBy("position").collect()
    assert [r.position for r in rows] == [0, 1, 2, 3]
    assert rows[0].first_name == "Ana" and rows[0].postcode == "4021"
    assert all(r.first_name is None and r.age is None for r in rows[1:])
    assert P.find_bad_payloads(df).count() == 0
