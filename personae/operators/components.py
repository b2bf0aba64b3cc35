"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from personae.session import fresh_name, shared_dir
from personae.sources.storage import delete_own, stage_at


def _attach_to_smallest(pairs: DataFrame, path: str) -> DataFrame:
    """Replace each (node, other) by (other, smallest other of the node).

    The smallest neighbours are staged, so the join back sees two plain tables
    and adaptive execution can split a node with very many neighbours.
    """
    smallest = stage_at(pairs.groupBy("node").agg(F.min("other").alias("low")), path)
    return pairs.join(smallest, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node id reachable, for every node with an edge.

    ``edges`` has two id columns, whatever their names; loops, repeated edges and
    either direction are fine, edges with a NULL end are ignored.

    Every round hangs first the larger and then the smaller neighbours of each node
    on the smallest one, until only stars are left.  Long chains collapse in a
    logarithmic number of rounds.  Each round is written to the shared folder, so
    the lineage stays short and a lost executor re-reads files.
    """
    spark = edges.sparkSession
    run = f"{shared_dir(spark)}/personae/staging/{fresh_name('components')}"
    a, b = edges.columns
    links = stage_at(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                     .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(), f"{run}/links-0")
    loops = stage_at(links.where("node = other").select("node"), f"{run}/loops")
    links, before, i = links.where("node > other"), None, 0
    while True:
        i += 1
        both = links.union(links.select("other", "node"))
        large = (_attach_to_smallest(both, f"{run}/large-{i}").where("other > node")
                 .select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct())
        large = stage_at(large, f"{run}/links-{i}-large")
        small = _attach_to_smallest(large, f"{run}/small-{i}")
        small = (small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
                 .where("node > other").distinct())
        links = stage_at(small, f"{run}/links-{i}")
        after = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")),
                          F.bit_xor(F.xxhash64("other", "node"))).first()
        for old in (f"links-{i - 1}", f"large-{i}", f"small-{i}", f"links-{i}-large"):
            delete_own(spark, f"{run}/{old}")
        if after == before:
            break
        before = after
    stars = links.select("node", F.col("other").alias("component"))
    roots = links.select(F.col("other").alias("node")).union(loops).distinct()
    return stars.union(roots.join(stars, "node", "left_anti").select("node", F.col("node").alias("component")))
