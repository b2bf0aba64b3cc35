"""Reports kept current from changes equal reports on the whole table, month after month."""

import datetime as dt

from pyspark.sql import functions as F

from personae import schemas
from personae.operators import reports
from personae.operators.enrich import build_prediction_lookup
from personae.operators.report_counts import items_from_counts, report_counts
from personae.plans import loads, monthly_reports
from personae.sources import table_store, tables
from tests.compare import same_rows, spark_rows


def test_every_month_equals_a_full_run(spark, data_root, scratch_dir):
    """On the folder of odd rows, over the first months."""
    folder = f"{data_root}/odd"
    users, responses = tables.read_users(spark, folder), tables.read_name_responses(spark, folder)
    records = tables.read_records(spark, folder).where("arrived_at < timestamp '2024-05-01'")
    table = "monthly.people"
    changes = monthly_reports.report_changes_by_month(users, records, responses, table, scratch_dir).collect()
    versions = table_store.versions(spark, scratch_dir, table)
    assert len(versions) >= 3
    lookup = build_prediction_lookup(responses)
    state = {(r.report, r.item): r.value for r in items_from_counts(report_counts(users)).collect()}
    for version in versions:
        month = dt.datetime.strptime(version.load, "month %Y-%m").replace(tzinfo=dt.timezone.utc)
        end = (month + dt.timedelta(days=32)).replace(day=1)
        expected = loads.merged_people(users, records.where(F.col("arrived_at") < F.lit(end)), lookup)
        published = spark.read.schema(schemas.USERS).parquet(version.path)
        ok, msg = same_rows(spark_rows(published), spark_rows(expected))
        assert ok, msg
        full = {(r.report, r.item): r.value for r in items_from_counts(report_counts(published)).collect()}
        for c in [c for c in changes if c.month == month.date()]:
            key = (c.report, c.item)
            assert (c.change == "added") == (key not in state) and state.get(key) == c.old_value
            assert c.old_value != c.new_value or c.change != "changed"
            if c.change == "removed":
                del state[key]
            else:
                state[key] = c.new_value
        assert state == full


def test_people_who_stay_are_not_written_every_month(spark, small_dir, scratch_dir):
    """500 people stay while one lands in each of six months; all of them are made up for the test."""
    users = spark.range(500).select(F.format_string("p%d@example.com", "id").alias("email"), F.lit("Ann").alias("first_name"))
    users = users.select(*[F.col(f.name) if f.name in users.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.USERS])
    landed = [(i, 1, i, dt.datetime(2024, i, 5), dt.datetime(2024, i, 6), {"email": f"p{i // 2}@example.com"}) for i in range(1, 7)]
    records = spark.createDataFrame(landed, schemas.RECORDS)
    responses = tables.read_name_responses(spark, small_dir).limit(0)
    monthly_reports.report_changes_by_month(users, records, responses, "monthly.stored", scratch_dir)
    versions, stored = table_store.versions(spark, scratch_dir, "monthly.stored"), {}
    for version in versions:
        files = spark.read.schema(schemas.USERS).parquet(version.path).groupBy("_metadata.file_path").count().collect()
        assert sum(r["count"] for r in files) == version.rows
        stored |= {r["file_path"]: r["count"] for r in files}
    assert [version.rows for version in versions] == [500] * 6
    assert sum(stored.values()) <= 2 * 500 + 5 * 6


def test_spans_hold_each_place_once():
    for places in range(1, 20):
        for start in range(places):
            for end in range(start, places + 1):
                spans = monthly_reports.spans_between(start, end, places)
                found = [len(set(spans) & set(monthly_reports.spans_around(i, places))) for i in range(places)]
                assert found == [int(start <= i < end) for i in range(places)] and len(set(spans)) == len(spans)


def test_counts_give_the_same_values_as_the_reports(spark, mid_dir):
    users = tables.read_users(spark, mid_dir)
    got = {(r.report, r.item): r.value for r in items_from_counts(report_counts(users)).collect()}
    of = lambda name: {item: value for (report, item), value in got.items() if report == name}
    assert of("above_average_age") == {r[0]: r[1] for r in reports.above_average_age(users).groupBy("country").count().collect()}
    assert of("name_diversity_histogram") == {str(r[0]): r[1] for r in reports.name_diversity_histogram(users).collect()}
    assert of("prediction_accuracy") == {r[0]: r[4] for r in reports.prediction_accuracy(users).collect()}
    assert of("top_birth_month") == {r[0]: r[1] and float(r[1]) for r in reports.top_birth_month(users).collect()}
    assert of("second_highest_age") == {r[0]: r[1] for r in reports.second_highest_age(users).collect()}


def test_no_arrivals_change_nothing(spark, small_dir, scratch_dir):
    users, responses = tables.read_users(spark, small_dir), tables.read_name_responses(spark, small_dir)
    records = tables.read_records(spark, small_dir).limit(0)
    changes = monthly_reports.report_changes_by_month(users, records, responses, "monthly.none", scratch_dir)
    assert changes.count() == 0 and changes.columns == ["month", "report", "item", "change", "old_value", "new_value"]
