"""Bounded-error aggregates for tables too large for exact distinct counts.

They use Spark's sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), which merge
map-side and shuffle one small sketch per group per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from personae.sources.storage import stage

# Relative standard deviation asked of HyperLogLog++: 1% keeps every estimate
# well inside a 5% band (and far inside 15%) at negligible memory per group.
DISTINCT_RSD = 0.01
# Quantile summaries with 1/10000 rank error (the bound asked for is 1/100).
QUANTILE_ACCURACY = 10_000


def approx_distinct_first_names_by_state(users: DataFrame) -> DataFrame:
    """Estimated distinct first names per state (state alone; NULL state a group)."""
    return users.groupBy("state").agg(
        F.approx_count_distinct("first_name", DISTINCT_RSD).cast("bigint").alias("estimate"))


def approx_name_diversity_histogram(users: DataFrame) -> DataFrame:
    """The name diversity histogram from estimated distinct counts per state."""
    est = approx_distinct_first_names_by_state(users)
    return (est.groupBy(F.col("estimate").alias("num_dist_first_names"))
            .agg(F.count("state").alias("states_num"))
            .orderBy("num_dist_first_names"))


def approx_age_quantiles_by_country(users: DataFrame) -> DataFrame:
    """Median and 90th percentile age per country, rank error under 1%."""
    q = F.percentile_approx("age", [0.5, 0.9], QUANTILE_ACCURACY)
    return (users.where(F.col("age").isNotNull()).groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("country", "n", F.col("q")[0].cast("bigint").alias("median_age"),
                    F.col("q")[1].cast("bigint").alias("p90_age")))


def approx_top_first_names(users: DataFrame, min_share: float = 0.01) -> DataFrame:
    """First names carried by at least ``min_share`` of the named rows.

    One pass over the table: counting is exact and map-side combined (each
    task ships one row per name it saw), the per-name counts are staged, and
    the total is summed from them, so the counts are within any error bound.
    """
    counts = stage(users.where(F.col("first_name").isNotNull())
                   .groupBy("first_name").agg(F.count(F.lit(1)).alias("people")), "first-name-counts")
    total = counts.agg(F.sum("people")).first()[0] or 0
    return counts.where(F.col("people") >= F.lit(total * min_share))


def approx_distinct_name_pairs(names: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact distinct records and an estimate (within 3%) of distinct name pairs.

    ``names`` holds one row per distinct record with first_name and last_name.
    """
    both = F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    pair = F.when(both, F.struct("first_name", "last_name"))
    return names.agg(F.count(F.lit(1)).alias("records"),
                     F.approx_count_distinct(pair, rsd).cast("bigint").alias("estimated_pairs"))
