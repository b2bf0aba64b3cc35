"""Hand-worked cases for the reports: ties, NULLs, case and rounding."""

import datetime as dt

import pytest

from personae import schemas
from personae.operators import reports, profiles

ROWS = [
    # first, last, gender, predicted, country, state, nationality, birth_date, age
    ("Ana", "Ames", "female", "female", "A", "s1", "NA", "1965-03-01", 60),
    ("Bo", "Beck", "male", "MALE", "A", "s1", "NA", "1985-03-15", 40),
    ("Ana", "Cruz", "female", "male", "A", "s1", "NA", "1985-07-01", 40),
    ("Di", "Dunn", "female", None, "A", "s2", "NA", "2004-07-09", 21),
    ("Ed", "Eng", "male", "male", "B", "s2", "NB", "1955-11-30", 70),
    ("Flo", "Fox", "female", "male", "B", "s1", "NB", "1955-11-01", 70),
    ("Gus", "Gray", "male", "female", "B", "s3", "NB", "1995-01-20", 30),
    ("Hal", "Hart", "male", "male", "C", "s3", "NC", "1975-05-05", 50),
    ("Ivy", "Ito", None, "female", "C", "s3", "NC", None, None),
    ("Jo", "Jung", "female", "female", None, None, "ND", "1945-12-31", 80),
    ("Jo", "Kerr", "female", "male", None, None, "NE", "1995-12-01", 30),
]


def users_frame(spark, rows):
    full = []
    for f, l, g, p, c, s, n, b, a in rows:
        d = dt.date.fromisoformat(b) if b else None
        full.append((f, l, None, g, None, None, None, n, d, a, None, None, s, c, None, None, None,
                     p, None, None))
    return spark.createDataFrame(full, schemas.USERS)


@pytest.fixture
def users(spark):
    return users_frame(spark, ROWS)


def test_above_average_age(users):
    got = [tuple(r) for r in reports.above_average_age(users).collect()]
    assert sorted(got[:2]) == [("Ed", "Eng", "male", "B", 70, 56.67, 13.329999999999998),
                               ("Flo", "Fox", "female", "B", 70, 56.67, 13.329999999999998)]
    assert got[2] == ("Ana", "Ames", "female", "A", 60, 40.25, 19.75)
    assert len(got) == 3


def test_mean_is_rounded_before_comparing(spark):
    # 249 people aged 40 and one aged 39: the mean 39.996 rounds to 40.0.
    rows = [("P", "Q", "male", "male", "X", "s", "NX", "1980-01-01", 40)] * 249
    rows.append(("R", "S", "male", "male", "X", "s", "NX", "1980-01-01", 39))
    assert reports.above_average_age(users_frame(spark, rows)).count() == 0
    # 1407/40 = 35.175 exactly rounds half away from zero to 35.18.
    rows = [("P", "Q", "male", "male", "X", "s", "NX", "1980-01-01", 35)] * 33
    rows += [("R", "S", "male", "male", "X", "s", "NX", "1980-01-01", 36)] * 7
    got = reports.above_average_age(users_frame(spark, rows)).collect()
    assert len(got) == 7 and {r.avg_age for r in got} == {35.18}


def test_name_diversity_histogram(users):
    got = [tuple(r) for r in reports.name_diversity_histogram(users).collect()]
    assert got == [(1, 0), (2, 1), (3, 2)]


def test_prediction_accuracy(users):
    got = [tuple(r) for r in reports.prediction_accuracy(users).collect()]
    assert got == [("C", 1, 1, 0, 100.0), ("A", 3, 2, 1, 66.67), (None, 2, 1, 1, 50.0),
                   ("B", 3, 1, 2, 33.33)]


def test_top_birth_month(users):
    got = [tuple(r) for r in reports.top_birth_month(users).collect()]
    assert got[0] == ("C", "05", 1)
    assert sorted(got[1:], key=str) == sorted([("A", "03", 2), ("B", "11", 2), (None, "12", 2)], key=str)


def test_second_highest_age(users):
    got = [tuple(r) for r in reports.second_highest_age(users).collect()]
    assert got == [("NA", 40), ("NC", None)]


def test_second_highest_age_rules(spark):
    rows = [("a", "b", "f", "f", "X", "s", n, None, age) for n, age in
            [("T1", 70), ("T1", 70), ("T1", 30), ("T2", 60), ("T2", 40), ("T2", 40),
             ("T3", 50), ("T3", None), ("T4", 20)]]
    df = users_frame(spark, rows)
    assert sorted(map(tuple, reports.second_highest_age(df).collect()), key=str) == \
        sorted([("T2", 40), ("T3", None)], key=str)
    dense = {tuple(r) for r in reports.second_highest_age(df, dense=True).collect()}
    assert dense == {("T1", 30), ("T2", 40), ("T3", None)}


def test_oldest_by_nationality(users):
    got = {tuple(r) for r in reports.oldest_by_nationality(users).collect()}
    assert got == {("NA", "Ana", "Ames", "A", 60), ("NB", "Ed", "Eng", "B", 70),
                   ("NB", "Flo", "Fox", "B", 70), ("NC", "Hal", "Hart", "C", 50),
                   ("ND", "Jo", "Jung", None, 80), ("NE", "Jo", "Kerr", None, 30)}


def test_sort_directions(users):
    diffs = [r.difference for r in reports.above_average_age(users).collect()]
    assert diffs == sorted(diffs)
    pct = [r.prediction_accuracy_percent for r in reports.prediction_accuracy(users).collect()]
    assert pct == sorted(pct, reverse=True)
    nums = [r.num for r in reports.top_birth_month(users).collect()]
    assert nums == sorted(nums)


def test_gender_split_and_bands(spark):
    rows = [("a", "b", g, None, "X", "s", "N", None, age) for g, age in
            [(" Female", 5), ("MALE", -5), ("unknown", 45), (None, None)]]
    df = users_frame(spark, rows)
    assert tuple(profiles.gender_split_by_country(df).first()) == ("X", 4, 1, 1, 1, 1)
    bands = {(r.band, r.people) for r in profiles.age_band_histogram(df).collect()}
    assert bands == {(0, 1), (-10, 1), (40, 1)}


def test_repartitioning_changes_nothing(users):
    a = sorted(map(tuple, reports.prediction_accuracy(users).collect()), key=str)
    b = sorted(map(tuple, reports.prediction_accuracy(users.repartition(7)).collect()), key=str)
    assert a == b


def test_duplicate_rows_with_signed_zero_nan_and_nulls(spark):
    base = ["A", "B"] + [None] * 16
    rows = [tuple(base + [-0.0, None]), tuple(base + [0.0, None]),
            tuple(base + [float("nan"), 1.0]), tuple(base + [float("nan"), 1.0]),
            tuple(["A", None] + [None] * 18), tuple([None, "A"] + [None] * 18),
            tuple(["C", "D"] + [None] * 18)]
    got = sorted((r.first_name, r.copies) for r in
                 profiles.duplicate_user_rows(spark.createDataFrame(rows, schemas.USERS)).collect())
    assert got == [("A", 2), ("A", 2)]
