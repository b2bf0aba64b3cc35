"""Name-based estimates of gender, age and nationality, learned with Spark.

Each model is a back-off table of label statistics keyed by ever coarser
views of a name: the exact name, its trimmed lower-case form, and its last
three and two letters, then the overall statistic.  Training is a handful
of group-bys over the training rows; scoring is a left join of the test
rows to each level, taking the first level with enough support.  Nothing
leaves Spark and no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from personae.functions.columns import strip_space
from personae.sources.records import distinct_record_leaves
from personae.sources.storage import stage

# Back-off levels: (name, how to derive the key from a name, minimum rows).
LEVELS = [
    ("exact", lambda c: c, 1),
    ("folded", lambda c: F.lower(strip_space(c)), 2),
    ("suffix3", lambda c: F.substring(F.lower(strip_space(c)), -3, 3), 5),
    ("suffix2", lambda c: F.substring(F.lower(strip_space(c)), -2, 2), 5),
]


def is_test_row() -> Column:
    """Held-out rows: record_id divisible by five."""
    return F.col("record_id") % 5 == 0


def labelled_rows(records: DataFrame, **leaves: str) -> DataFrame:
    """Distinct records with the given person leaves under their keywords' names; no other leaf is read."""
    return (distinct_record_leaves(records, list(leaves.values()))
            .select("record_id", *[F.col(leaf).alias(name) for name, leaf in leaves.items()]))


def _with_level_keys(df: DataFrame, name_col: str) -> DataFrame:
    """Rows with every back-off key, staged once: training, priors and scoring all read them."""
    keyed = df.select("*", *[fn(F.col(name_col)).alias(f"k_{lvl}") for lvl, fn, _ in LEVELS])
    return stage(keyed, "model-rows")


def _backoff(test: DataFrame, tables: dict[str, DataFrame], value_cols: list[str],
             fallback: dict[str, Column]) -> DataFrame:
    """Join test rows to every level; take values from the first level with support."""
    out = test
    for lvl, _, min_rows in LEVELS:
        t = tables[lvl]
        renamed = t.select(F.col("key").alias(f"k_{lvl}"),
                           *[F.when(F.col("n") >= min_rows, F.col(v)).alias(f"{v}_{lvl}") for v in value_cols],
                           (F.col("n") >= min_rows).alias(f"ok_{lvl}"))
        out = out.join(renamed, f"k_{lvl}", "left")
    chosen = {}
    for v in value_cols:
        expr = fallback[v]
        for lvl, _, _ in reversed(LEVELS):
            expr = F.when(F.coalesce(F.col(f"ok_{lvl}"), F.lit(False)), F.col(f"{v}_{lvl}")).otherwise(expr)
        chosen[v] = expr
    return out.select("record_id", *[e.alias(v) for v, e in chosen.items()])


def train_gender_from_name(records: DataFrame) -> DataFrame:
    """Predict 'female'/'male' from the first name; score the held-out rows.

    ``probability_female`` is the smoothed share of female training rows at
    the first back-off level that knows the name; a tie gives 0.5 and so
    'female'.
    """
    label = F.lower(strip_space("gender"))
    rows = (labelled_rows(records, first_name="p_first", gender="p_gender")
            .where(F.col("first_name").isNotNull() & label.isin("female", "male"))
            .select("record_id", "first_name", (label == "female").cast("int").alias("y")))
    rows = _with_level_keys(rows, "first_name")
    train, test = rows.where(~is_test_row()), rows.where(is_test_row())
    tables = {lvl: train.groupBy(F.col(f"k_{lvl}").alias("key"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("f"))
              .withColumn("p", (F.col("f") + 0.5) / (F.col("n") + 1))
              for lvl, _, _ in LEVELS}
    prior = train.agg(F.avg("y")).first()[0]
    prior = 0.5 if prior is None else float(prior)
    scored = _backoff(test, tables, ["p"], {"p": F.lit(prior)})
    return scored.select("record_id",
                         F.when(F.col("p") >= 0.5, "female").otherwise("male").alias("predicted_gender"),
                         F.col("p").cast("double").alias("probability_female"))


AGE_SHRINK = 3.0


def predict_age_from_name(records: DataFrame) -> DataFrame:
    """Predict age as the (shrunk) mean training age at the first back-off level of the first name."""
    rows = (labelled_rows(records, first_name="p_first", age="p_dob_age")
            .where(F.col("first_name").isNotNull() & F.col("age").isNotNull())
            .select("record_id", "first_name", F.col("age").cast("double").alias("y")))
    rows = _with_level_keys(rows, "first_name")
    train, test = rows.where(~is_test_row()), rows.where(is_test_row())
    mean = train.agg(F.avg("y")).first()[0]
    prior = float(mean) if mean is not None else 0.0
    # Each name's mean is pulled toward the overall mean by AGE_SHRINK
    # pseudo-rows, which damps names seen only a few times.
    tables = {lvl: train.groupBy(F.col(f"k_{lvl}").alias("key"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
              .withColumn("m", (F.col("s") + F.lit(AGE_SHRINK * prior)) / (F.col("n") + F.lit(AGE_SHRINK)))
              for lvl, _, _ in LEVELS}
    scored = _backoff(test, tables, ["m"], {"m": F.lit(float(mean) if mean is not None else None)})
    return scored.select("record_id", F.col("m").cast("double").alias("predicted_age"))


def _mode_table(train: DataFrame, key: str) -> DataFrame:
    """Per key: most frequent label (ties to the smallest), its share and the rows."""
    counts = train.groupBy(F.col(key).alias("key"), "y").agg(F.count(F.lit(1)).alias("c"))
    return (counts.groupBy("key").agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("y"))).alias("top"),
        F.sum("c").alias("n"))
        .select("key", F.col("top.y").alias("label"),
                (-F.col("top.neg") / F.col("n")).alias("share"), "n"))


def predict_nationality_from_name(records: DataFrame) -> DataFrame:
    """Predict the nationality code as the most frequent code at the first
    back-off level of the last name; ``probability`` is that code's share."""
    rows = (labelled_rows(records, last_name="p_last", nationality="p_nat")
            .where(F.col("last_name").isNotNull() & F.col("nationality").isNotNull())
            .select("record_id", "last_name", F.col("nationality").alias("y")))
    rows = _with_level_keys(rows, "last_name")
    train, test = rows.where(~is_test_row()), rows.where(is_test_row())
    tables = {lvl: _mode_table(train, f"k_{lvl}") for lvl, _, _ in LEVELS}
    overall = (train.groupBy("y").agg(F.count(F.lit(1)).alias("c"))
               .agg(F.min(F.struct((-F.col("c")).alias("neg"), F.col("y"))).alias("top"),
                    F.sum("c").alias("n"))
               .select("top.y", (-F.col("top.neg") / F.col("n")).alias("share")).first())
    fallback = {"label": F.lit(overall[0] if overall else None),
                "share": F.lit(float(overall[1]) if overall else None)}
    scored = _backoff(test, tables, ["label", "share"], fallback)
    return scored.select("record_id", F.col("label").alias("predicted_nationality"),
                         F.col("share").cast("double").alias("probability"))
