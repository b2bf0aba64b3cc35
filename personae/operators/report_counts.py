"""The five reports from counts that can be added and subtracted.

One pass over people gives all counts that the reports need: how many people have each
age in a country, each first name in a state, and so on.  Rows that join the people
table add to them, rows that leave it subtract, so reports stay current from the
changes alone, and the counts are far smaller than the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from personae.functions.columns import birth_month, round_ratio, same_label

AGE_IN_COUNTRY, NAME_IN_STATE, LABEL_IN_COUNTRY, MONTH_IN_COUNTRY, AGE_IN_NATION = "age", "name", "label", "month", "nation_age"


def report_counts(people: DataFrame, copies: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """``kind``, ``key``, ``value`` and ``people`` for all that the reports count.

    ``copies`` names a column with the number of times that each row counts; it is
    negative for rows that leave the table.  Rows that differ in the columns ``by`` are counted apart.
    """
    def one(kind: str, key: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"), value.cast("string").alias("value"))
    age = F.col("age")
    counted = F.array_compact(F.array(
        F.when(F.col("country").isNotNull() & age.isNotNull(), one(AGE_IN_COUNTRY, "country", age)),
        one(NAME_IN_STATE, "state", F.col("first_name")),
        F.when(F.col("gender").isNotNull() & F.col("predicted_gender").isNotNull(),
               one(LABEL_IN_COUNTRY, "country", same_label("gender", "predicted_gender"))),
        one(MONTH_IN_COUNTRY, "country", birth_month("birth_date")),
        one(AGE_IN_NATION, "nationality", age)))
    return summed(people.select(*by, F.explode(counted).alias("c"), (F.col(copies) if copies else F.lit(1)).alias("people"))
                  .select(*by, "c.*", "people"), by)


def summed(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts of the same thing added up; those that cancel out go."""
    return (counts.groupBy(*by, "kind", "key", "value").agg(F.sum("people").cast("bigint").alias("people"))
            .where(F.col("people") != 0))


def items_from_counts(counts: DataFrame) -> DataFrame:
    """The five reports in one table: ``report``, ``item`` and ``value``.

    Items are countries, nationalities or name counts; values are people above their
    country's mean age, states, percentages, months (1 to 12) or ages.
    """
    def of(kind: str) -> DataFrame:
        return counts.where(F.col("kind") == kind).select("key", "value", "people")

    def part(report: str, df: DataFrame, item: str, value: F.Column | str) -> DataFrame:
        value = F.col(value) if isinstance(value, str) else value
        return df.select(F.lit(report).alias("report"), F.col(item).cast("string").alias("item"), value.cast("double").alias("value"))

    # At most one row for each age, so a country's ages fit in one array.
    ages = of(AGE_IN_COUNTRY).withColumn("age", F.col("value").cast("bigint"))
    means = ages.groupBy("key").agg(round_ratio(F.sum(F.col("age") * F.col("people")), F.sum("people")).alias("mean"),
                                    F.collect_list(F.struct("age", "people")).alias("ages"))
    above = (means.select("key", "mean", F.explode("ages").alias("a")).where(F.col("a.age") > F.col("mean"))
             .groupBy("key").agg(F.sum("a.people").alias("above")))
    names = of(NAME_IN_STATE).groupBy("key").agg(F.count("value").alias("names"))
    right = F.sum(F.when(F.col("value") == "true", F.col("people")).otherwise(0))
    labels = of(LABEL_IN_COUNTRY).groupBy("key").agg(round_ratio(right * 100, F.sum("people")).alias("percent"))
    # Most people first, then the earliest month; the unknown month comes last.
    best = F.min(F.struct((-F.col("people")).alias("fewest"), F.coalesce("value", F.lit("~")).alias("order"), "value"))
    months = of(MONTH_IN_COUNTRY).groupBy("key").agg(best.alias("best"))
    oldest = Window.partitionBy("key").orderBy(F.col("value").cast("bigint").desc_nulls_last())
    second = (of(AGE_IN_NATION).withColumn("older", F.sum("people").over(oldest.rowsBetween(Window.unboundedPreceding, -1)))
              .where("older = 1"))
    return reduce(DataFrame.unionByName, [
        part("above_average_age", above, "key", "above"),
        part("name_diversity_histogram", names.groupBy("names").agg(F.count("key").alias("states")), "names", "states"),
        part("prediction_accuracy", labels, "key", "percent"),
        part("top_birth_month", months, "key", "best.value"),
        part("second_highest_age", second, "key", "value")])


def item_changes(items: DataFrame, last: int) -> DataFrame:
    """What differs between neighbouring states of the reports: ``step``, ``report``, ``item``, ``change`` and both values.

    ``items`` has the reports of every ``step`` from 0 to ``last``.
    """
    steps = items.groupBy("report", "item").agg(F.map_from_entries(F.collect_list(F.struct("step", F.struct("value")))).alias("at"))
    pairs = (steps.select("report", "item", "at", F.explode(F.sequence(F.lit(1), F.lit(last))).alias("step"))
             .select("step", "report", "item", F.try_element_at("at", F.col("step") - 1).alias("old"), F.try_element_at("at", "step").alias("new"))
             .where(~F.col("old").eqNullSafe(F.col("new"))))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.select("step", "report", "item", change.alias("change"),
                        F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"))
