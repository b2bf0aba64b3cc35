"""Plan shapes that keep the jobs scalable, and the SQL text form of the reports."""

import pytest

from personae.operators import models, people, profiles, reports
from personae.plans import jobs
from personae.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, small_dir):
    users = tables.read_users(spark, small_dir)
    for df in (reports.above_average_age(users), reports.name_diversity_histogram(users),
               reports.prediction_accuracy(users), reports.top_birth_month(users),
               reports.second_highest_age(users), profiles.column_null_profile(users)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(reports.prediction_accuracy(tables.read_users(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(gender), IsNotNull(predicted_gender)]" in text
    assert "ReadSchema: struct<gender:string,country:string,predicted_gender:string>" in text


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    users = tables.read_users(spark, small_dir)
    assert "WindowGroupLimit" in plan_text(profiles.top_first_names_by_country(users))
    assert "WindowGroupLimit" in plan_text(jobs.limit_batch(spark, small_dir))


def test_group_stats_are_broadcast_after_a_size_check(spark, small_dir):
    text = plan_text(reports.above_average_age(tables.read_users(spark, small_dir)))
    assert "BroadcastHashJoin" in text


def test_record_reads_prune_credentials(spark, small_dir):
    text = plan_text(jobs.flatten_records(spark, small_dir))
    assert "login" not in text and "registered" not in text and "password" not in text


def test_jobs_read_only_the_person_fields_they_use(spark, small_dir):
    records = tables.read_records(spark, small_dir)
    for df in (people.latest_record_per_email(records), people.records_by_email(records, ["p_country"]),
               models.labelled_rows(records, first_name="p_first", gender="p_gender")):
        text = plan_text(df)
        assert "phone" not in text and "postcode" not in text
