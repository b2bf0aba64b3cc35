"""Data-quality views of landed records, on made-up records that trip each rule."""

import datetime as dt

from pyspark.sql import functions as F

from personae.operators import quality
from tests.payload_samples import person
from tests.test_ingest import records_frame


def test_age_mismatch_and_leap_birthdays(spark):
    items = [(1, 0, person(dob="2000-02-29T10:00:00Z", age=23)),   # 2023-02-28: not yet 23
             (2, 0, person(dob="2000-02-29T10:00:00Z", age=23)),   # 2023-03-01: 23
             (3, 0, person(dob="2000-02-29T10:00:00Z", age=24)),   # 2024-02-29: 24
             (4, 0, person(dob="1990-06-15T00:00:00Z", age=None)),
             (5, 0, person(dob="not-a-date", age=30))]
    fetched = {1: "2023-02-28 23:59:59", 2: "2023-03-01 00:00:00", 3: "2024-02-29 12:00:00",
               4: "2023-01-01 00:00:00", 5: "2023-01-01 00:00:00"}
    recs = records_frame(spark, items)
    mapping = F.create_map(*[x for k, v in fetched.items() for x in (F.lit(k), F.lit(v))])
    recs = recs.withColumn("fetched_at", F.to_timestamp(mapping[F.col("record_id")]))
    got = [tuple(r) for r in quality.age_birth_date_mismatch(recs).collect()]
    assert [(r[0], r[1], r[3], r[4]) for r in got] == [(1, dt.date(2000, 2, 29), 23, 22)]


def test_untidy_text_fields(spark):
    items = [(1, 0, person(first=" Ana", email="ana@example.com")),
             (2, 0, person(last="Ames ", email="Ana@Example.com")),
             (3, 0, person(email=" ana@example.com")),
             (4, 0, person())]
    got = {r.record_id: r.untidy for r in quality.untidy_text_fields(records_frame(spark, items)).collect()}
    assert got == {1: ["first_name"], 2: ["last_name", "email"], 3: ["email"]}


def test_late_arrivals(spark):
    items = [(1, 30, person()), (1, 5, person()), (2, 90, person()), (3, 60 * 25, person())]
    got = [tuple(r) for r in quality.late_arrival_report(records_frame(spark, items)).collect()]
    assert got == [(dt.date(2024, 5, 1), 3, 2, 1, 25 * 3600)]
