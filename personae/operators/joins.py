"""Joining rows to a per-group table that is usually small.

A group table (one row per country, nationality, ...) is staged in the shared
folder first.  Its size in bytes is then known, so Spark broadcasts it when it is
within ``spark.sql.autoBroadcastJoinThreshold`` and otherwise joins by a shuffle
that adaptive execution can split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from personae.sources.storage import stage


def join_group_stat(rows: DataFrame, stats: DataFrame, keys: list[str], how: str = "inner",
                    null_safe: bool = False, name: str = "group-stats") -> DataFrame:
    """Attach each row's group statistics; NULL keys match only when ``null_safe``."""
    side = stage(stats, name)
    if not null_safe:
        return rows.join(side, keys, how)
    renamed = side.select(*[F.col(k).alias(f"__{k}") for k in keys],
                          *[c for c in side.columns if c not in keys])
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"__{k}"])
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, how).drop(*[f"__{k}" for k in keys])
