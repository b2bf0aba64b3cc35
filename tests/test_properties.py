"""Invariants of the reports on real tables, and exact rounding against Python fractions."""

import math
import os
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies as st

from personae.functions.columns import round_ratio
from personae.operators import enrich, reports
from personae.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def users(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip("folder missing")
    return tables.read_users(spark, d)


def test_accuracy_counts_add_up(users):
    rows = reports.prediction_accuracy(users).collect()
    kept = users.where("gender is not null and predicted_gender is not null").count()
    assert sum(r.total_records for r in rows) == kept
    assert all(r.correct_predictions + r.incorrect_predictions == r.total_records for r in rows)


def test_histogram_counts_every_state_once(users):
    rows = reports.name_diversity_histogram(users).collect()
    states = users.where("state is not null").select("state").distinct().count()
    assert sum(r.states_num for r in rows) == states


def test_one_top_month_per_country(users):
    rows = reports.top_birth_month(users).collect()
    countries = users.select("country").distinct().count()
    assert len(rows) == countries == len({r.country for r in rows})


def test_reports_ignore_partitioning(users):
    shuffled = users.repartition(13, "first_name")
    for report in (reports.above_average_age, reports.second_highest_age, reports.top_birth_month):
        a = sorted(map(tuple, report(users).collect()), key=str)
        b = sorted(map(tuple, report(shuffled).collect()), key=str)
        assert a == b


def test_enrichment_keeps_row_count(spark, mid_dir):
    records = tables.read_records(spark, mid_dir)
    lookup = enrich.build_prediction_lookup(tables.read_name_responses(spark, mid_dir))
    assert enrich.enrich_records(records, lookup).count() == records.select("record_id").distinct().count()


def python_round(num: int, den: int, places: int = 2) -> float:
    """Half away from zero on the exact fraction."""
    q = Fraction(num, den) * 10 ** places
    whole = math.floor(abs(q) + Fraction(1, 2))
    return math.copysign(whole, q) / 10 ** places if whole else 0.0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(round_ratio("n", "d").alias("v")).collect()]
    assert got == [python_round(n, d) for n, d in pairs]


def test_round_ratio_halfway_cases(spark):
    df = spark.createDataFrame([(1407, 40), (-1407, 40), (9999, 250), (1, 8), (0, 5), (5, 0)], "n long, d long")
    got = [r.v for r in df.select(round_ratio("n", "d").alias("v")).collect()]
    assert got == [35.18, -35.18, 40.0, 0.13, 0.0, None]
