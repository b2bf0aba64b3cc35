"""Bounded-error aggregates stay within their stated error against exact answers."""

import math
import os

import pytest

from personae.operators import approx, enrich
from personae.sources import records as R, tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def users(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip("folder missing")
    return tables.read_users(spark, d).toPandas(), tables.read_users(spark, d)


def test_distinct_first_names_by_state(users):
    pdf, df = users
    exact = pdf.groupby("state", dropna=False).first_name.nunique()
    got = {r.state: r.estimate for r in approx.approx_distinct_first_names_by_state(df).collect()}
    exact = {(None if k != k else k): v for k, v in exact.items()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_age_quantiles(users):
    pdf, df = users
    for r in approx.approx_age_quantiles_by_country(df).collect():
        ages = sorted(pdf[(pdf.country == r.country) if r.country is not None else pdf.country.isna()].age.dropna())
        n = len(ages)
        assert r.n == n
        for value, q in ((r.median_age, 0.5), (r.p90_age, 0.9)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(ages) if a == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_top_first_names(users):
    pdf, df = users
    named = pdf[pdf.first_name.notna()]
    share = named.first_name.value_counts() / len(named)
    got = {r.first_name: r.people for r in approx.approx_top_first_names(df).collect()}
    assert set(share[share >= 0.01].index) <= set(got)
    assert all(share[name] >= 0.005 for name in got)
    counts = named.first_name.value_counts()
    assert all(abs(counts[k] - v) <= 0.001 * len(named) for k, v in got.items())


def test_distinct_name_pairs(spark, mid_dir):
    recs = tables.read_records(spark, mid_dir)
    flat = R.flatten_records(recs).toPandas()
    both = flat[flat.first_name.notna() & flat.last_name.notna()]
    exact = len(both[["first_name", "last_name"]].drop_duplicates())
    (row,) = approx.approx_distinct_name_pairs(enrich.record_names(recs)).collect()
    assert row.records == len(flat)
    assert abs(row.estimated_pairs - exact) <= 0.03 * exact
