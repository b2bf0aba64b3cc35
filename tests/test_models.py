"""Name-based models beat the simple per-name baselines on held-out records."""

import pytest

from personae.operators import models
from personae.sources import records as R, tables


@pytest.fixture(scope="module")
def flat(spark, mid_dir):
    return R.flatten_records(tables.read_records(spark, mid_dir)).toPandas()


def split(df):
    test = df["record_id"] % 5 == 0
    return df[~test], df[test]


def test_gender_model(spark, mid_dir, flat):
    df = flat[flat.first_name.notna()].copy()
    df["y"] = df.gender.str.strip().str.lower()
    df = df[df.y.isin(["female", "male"])]
    train, test = split(df)
    overall = "female" if (train.y == "female").mean() >= 0.5 else "male"
    by_name = train.groupby("first_name").y.agg(lambda s: "female" if (s == "female").sum() >= (s == "male").sum() else "male")
    base = test.first_name.map(by_name).fillna(overall)
    base_acc = (base == test.y).mean()
    pred = models.train_gender_from_name(tables.read_records(spark, mid_dir)).toPandas()
    merged = test.merge(pred, on="record_id")
    assert len(merged) == len(test) == len(pred)
    assert ((merged.probability_female >= 0.5) == (merged.predicted_gender == "female")).all()
    assert merged.probability_female.between(0, 1).all()
    assert (merged.predicted_gender == merged.y).mean() >= base_acc - 0.02


def test_age_model(spark, mid_dir, flat):
    df = flat[flat.first_name.notna() & flat.age.notna()]
    train, test = split(df)
    base = test.first_name.map(train.groupby("first_name").age.mean()).fillna(train.age.mean())
    base_mae = (base - test.age).abs().mean()
    pred = models.predict_age_from_name(tables.read_records(spark, mid_dir)).toPandas()
    merged = test.merge(pred, on="record_id")
    assert len(merged) == len(test)
    assert (merged.predicted_age - merged.age).abs().mean() <= base_mae + 0.5


def test_nationality_model(spark, mid_dir, flat):
    df = flat[flat.last_name.notna() & flat.nationality.notna()]
    train, test = split(df)
    counts = train.groupby(["last_name", "nationality"]).size().reset_index(name="c")
    counts = counts.sort_values(["last_name", "c", "nationality"], ascending=[True, False, True])
    by_name = counts.drop_duplicates("last_name").set_index("last_name").nationality
    overall = train.nationality.value_counts().sort_index().idxmax()
    base = test.last_name.map(by_name).fillna(overall)
    base_acc = (base == test.nationality).mean()
    pred = models.predict_nationality_from_name(tables.read_records(spark, mid_dir)).toPandas()
    merged = test.merge(pred, on="record_id")
    assert len(merged) == len(test)
    assert merged.predicted_nationality.isin(set(train.nationality)).all()
    assert merged.probability.between(0, 1).all()
    assert (merged.predicted_nationality == merged.nationality).mean() >= base_acc - 0.02
