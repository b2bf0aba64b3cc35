"""The five reports over the published people table, and their variants.

Each report aggregates before it ranks, so windows only ever see one row
per group value (at most 13 months per country, one row per distinct age
per nationality), never the raw rows of a large country.  Row-level output
that needs a group statistic joins the rows to a small, size-checked group
table instead of a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from personae.functions.columns import birth_month, count_where, round_ratio, same_label
from personae.operators.joins import join_group_stat


def above_average_age(users: DataFrame) -> DataFrame:
    """People older than their country's mean age, the mean rounded to two
    decimals (halves away from zero) before the strict comparison.

    NULL countries and NULL ages give nothing; duplicates are kept; sorted by
    ``difference`` ascending, so the largest outliers come last.
    """
    people = users.select("first_name", "last_name", "gender", "country", "age").where(
        F.col("country").isNotNull() & F.col("age").isNotNull())
    stats = (people.groupBy("country")
             .agg(round_ratio(F.sum("age"), F.count("age")).alias("avg_age")))
    return (join_group_stat(people, stats, ["country"], name="country-avg-age")
            .where(F.col("age") > F.col("avg_age"))
            .select("first_name", "last_name", "gender", "country", "age", "avg_age",
                    F.abs(F.col("age") - F.col("avg_age")).alias("difference"))
            .orderBy("difference"))


def name_diversity_histogram(users: DataFrame) -> DataFrame:
    """How many states have each count of distinct first names.

    Grouped by state alone (same-named states of different countries merge).
    The NULL state forms a group but is not counted as a state, so a bucket
    may show ``states_num`` 0.
    """
    per_state = (users.select("state", "first_name").distinct()
                 .groupBy("state").agg(F.count("first_name").alias("num_dist_first_names")))
    return (per_state.groupBy("num_dist_first_names")
            .agg(F.count("state").alias("states_num"))
            .orderBy("num_dist_first_names"))


def prediction_accuracy(users: DataFrame, by: str = "country") -> DataFrame:
    """Right, wrong and percent right of predicted against stated gender, per ``by``.

    Rows missing either label are left out; labels compare case-insensitively.
    """
    kept = users.where(F.col("gender").isNotNull() & F.col("predicted_gender").isNotNull())
    return (kept.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_records"),
        count_where(same_label("gender", "predicted_gender")).alias("correct_predictions"))
        .select(by, "total_records", "correct_predictions",
                (F.col("total_records") - F.col("correct_predictions")).alias("incorrect_predictions"),
                round_ratio(F.col("correct_predictions") * 100, "total_records")
                .alias("prediction_accuracy_percent"))
        .orderBy(F.desc("prediction_accuracy_percent")))


def top_birth_month(users: DataFrame, by: str = "country") -> DataFrame:
    """The most common birth month per ``by`` (months pooled across years).

    The NULL month is a month of its own.  Ties go to the earliest month, the
    NULL month ranking after '12'.  Sorted by ``num`` ascending.
    """
    counts = (users.groupBy(by, birth_month("birth_date").alias("birth_month"))
              .agg(F.count(F.lit(1)).alias("num")))
    # Smallest (-num, month) wins: most rows, then earliest month, NULL last.
    best = F.min(F.struct((-F.col("num")).alias("neg"),
                          F.coalesce("birth_month", F.lit("~")).alias("k"),
                          "birth_month", "num")).alias("b")
    return (counts.groupBy(by).agg(best)
            .select(by, F.col("b.birth_month").alias("birth_month"), F.col("b.num").alias("num"))
            .orderBy("num"))


def second_highest_age(users: DataFrame, dense: bool = False) -> DataFrame:
    """The age ranked second in each nationality.

    With ``dense=False`` ranks leave gaps after ties (a tie for the oldest
    gives no row); with ``dense=True`` it is the second-largest distinct age.
    NULL ages rank after every age.  Sorted by the age descending.
    """
    ages = users.groupBy("nationality", "age").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("nationality").orderBy(F.col("age").desc_nulls_last())
    if dense:
        rank = F.row_number().over(order)
    else:
        ahead = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1))
        rank = F.coalesce(ahead, F.lit(0)) + 1
    return (ages.withColumn("rank", rank).where(F.col("rank") == 2)
            .select("nationality", F.col("age").alias("second_highest_age"))
            .orderBy(F.desc("second_highest_age")))


def oldest_by_nationality(users: DataFrame) -> DataFrame:
    """Everyone sharing the highest age of their nationality (NULL is a group)."""
    people = users.select("nationality", "first_name", "last_name", "country", "age").where(
        F.col("age").isNotNull())
    top = people.groupBy("nationality").agg(F.max("age").alias("top_age"))
    return (join_group_stat(people, top, ["nationality"], null_safe=True, name="nationality-top-age")
            .where(F.col("age") == F.col("top_age"))
            .select("nationality", "first_name", "last_name", "country", "age"))


def first_name_diversity_by_state(users: DataFrame) -> DataFrame:
    """Distinct first names and people per exact (country, state) pair."""
    per_name = (users.where(F.col("country").isNotNull() & F.col("state").isNotNull())
                .groupBy("country", "state", "first_name").agg(F.count(F.lit(1)).alias("c")))
    return (per_name.groupBy("country", "state")
            .agg(F.sum("c").alias("people"), F.count("first_name").alias("distinct_first_names"))
            .withColumn("diversity", F.col("distinct_first_names") / F.col("people")))

