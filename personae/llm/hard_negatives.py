"""Hard negatives: for an anchor and one of its own kind, the rows of other kinds that are almost as near.

Nearness is the inner product of whole-number vectors.  Rows are packed into tiles by
sorting on one coordinate, cutting into slabs, and sorting each slab on the next; an
R-tree over a tile holds the smallest and largest value of each coordinate on every
page.  These bound the inner product with any anchor, so a queue takes the most
promising page first and passes over those that can't hold a wanted score.

Anchors first find their positives and then, knowing those scores, their negatives.
Both times every anchor meets every tile once, in blocks of bounded size, and takes only
its best rows out of each.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from personae.sources.storage import stage

ROWS_PER_TILE, ANCHORS_PER_BLOCK = 65_536, 16_384
ROWS_PER_PAGE, PAGES_PER_NODE = 256, 16
# A negative scores at least so many percent of the positive, and no more than it.
LEAST_PERCENT = 80


@dataclass
class Best:
    """The best ``k`` rows found with a score from ``low`` to ``high``; ties go to the smaller id."""

    low: int
    high: int
    k: int
    scores: np.ndarray
    ids: np.ndarray

    def may_be_in(self, lower: int, upper: int) -> bool:
        """Whether a page whose scores lie between the bounds can change the result."""
        least = self.scores[-1] if len(self.scores) == self.k else self.low
        return lower <= self.high and upper >= max(self.low, least)

    def take(self, scores: np.ndarray, ids: np.ndarray) -> None:
        least = max(self.low, self.scores[-1]) if len(self.scores) == self.k else self.low
        wanted = (scores >= least) & (scores <= self.high)
        if wanted.any():
            scores, ids = np.append(self.scores, scores[wanted]), np.append(self.ids, ids[wanted])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def packed_order(points: np.ndarray, coordinates: list[int], page: int) -> np.ndarray:
    """An order of the points in which those of a page are near each other: sort, cut into slabs, go on in each."""
    pages = -(-len(points) // page)
    order = np.argsort(points[:, coordinates[0]], kind="stable") if coordinates else np.arange(len(points))
    if len(coordinates) < 2 or pages < 2:
        return order
    slabs = max(2, round(pages ** (1 / len(coordinates))))
    size = -(-pages // slabs) * page
    return np.concatenate([part[packed_order(points[part], coordinates[1:], page)]
                           for part in (order[i:i + size] for i in range(0, len(order), size))])


class RTree:
    """Boxes over pages of points, and over nodes of pages, up to a single root."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        spread = np.argsort(-np.ptp(points, axis=0), kind="stable")[:3].tolist()
        order = packed_order(points, spread, ROWS_PER_PAGE)
        self.points, self.ids, self.labels = points[order], ids[order], labels[order]
        starts = np.arange(0, len(points), ROWS_PER_PAGE)
        self.levels = [(np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), PAGES_PER_NODE)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, anchor: np.ndarray, anchor_id: int, label: int, same_label: bool, wanted: list[Best]) -> None:
        """Fill ``wanted`` from the rows of the anchor's label, or of all others; never with the anchor itself."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        queue = []

        def push(level: int, first: int, last: int) -> None:
            low, high = (box[first:last] for box in self.levels[level])
            for i, (lower, upper) in enumerate(zip((low @ up + high @ down).tolist(), (high @ up + low @ down).tolist())):
                heapq.heappush(queue, (-upper, lower, level, first + i))

        push(len(self.levels) - 1, 0, 1)
        while queue:
            upper, lower, level, i = heapq.heappop(queue)
            if not any(best.may_be_in(lower, -upper) for best in wanted):
                continue
            if level:
                push(level - 1, i * PAGES_PER_NODE, (i + 1) * PAGES_PER_NODE)
                continue
            page = slice(i * ROWS_PER_PAGE, (i + 1) * ROWS_PER_PAGE)
            ids = self.ids[page]
            fits = ((self.labels[page] == label) == same_label) & (ids != anchor_id)
            scores, ids = (self.points[page] @ anchor)[fits], ids[fits]
            for best in wanted:
                best.take(scores, ids)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``point`` (each component times 256, rounded down) of the rows that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x * 256)).alias("point")))
    usual = rows.groupBy(F.size("point").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where((F.size("point") == (usual["n"] if usual else 0)) & (F.size("point") > 0)).distinct()


def place_below(cuts: Column, value: Column) -> Column:
    """How many of the cuts lie at or below the value."""
    return F.size(F.filter(cuts, lambda cut: cut <= value))


def with_tiles(rows: DataFrame, tiles: int) -> tuple[DataFrame, int]:
    """Deal rows into at least ``tiles`` tiles of like size by the two coordinates that vary most; also their number.

    A fraction that comes from the id keeps rows with equal coordinates apart.
    """
    length = len((rows.select("point").first() or [[]])[0])
    if tiles < 2 or not length:
        return rows.withColumn("tile", F.lit(0)), 1
    spread = rows.agg(*[F.var_pop(F.col("point")[i]).alias(str(i)) for i in range(length)]).first()
    first, second = (sorted(range(length), key=lambda i: -spread[i]) * 2)[:2]
    fraction = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20)
    rows = rows.withColumn("x", F.col("point")[first] + fraction).withColumn("y", F.col("point")[second] + fraction)
    slabs = max(1, round(tiles ** 0.5))
    per_slab = -(-tiles // slabs)
    shares = lambda n: [i / n for i in range(1, n)]
    x_cuts = rows.approxQuantile("x", shares(slabs), 0.001) if slabs > 1 else []
    rows = rows.withColumn("slab", place_below(F.array(*map(F.lit, x_cuts)), F.col("x")) if x_cuts else F.lit(0))
    y_cuts = stage(rows.groupBy("slab").agg(F.percentile_approx("y", shares(per_slab), 1000).alias("cuts")), "slab-cuts")
    return (rows.join(y_cuts, "slab").withColumn("tile", F.col("slab") * per_slab + place_below(F.col("cuts"), F.col("y")))
            .select("vec_id", "label", "point", "tile")), slabs * per_slab


def search_tiles(tiled: DataFrame, tiles: int, anchors: DataFrame, blocks: int, same_label: bool, k: int) -> DataFrame:
    """The best rows of every tile for each anchor and each of its ``windows`` (``of``, ``low``, ``high``).

    Gives ``anchor_id``, ``of``, ``found_id`` and ``score``.
    """
    windows = "array<struct<of: long, low: long, high: long>>"
    cells = (tiled.select("tile", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "label", "point",
                          F.lit(None).cast(windows).alias("windows"))
             .unionByName(anchors.select(
                 F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"),
                 F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "label", "point", "windows")))

    def search(cell: pa.Table) -> pa.Table:
        ids, labels = (cell.column(c).to_numpy() for c in ("vec_id", "label"))
        points = cell.column("point").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asks = cell.column("windows").is_valid().to_numpy()
        found = []
        if asks.any() and not asks.all():
            tree = RTree(points[~asks], ids[~asks], labels[~asks])
            asked = cell.column("windows").filter(pa.array(asks)).to_pylist()
            for anchor, anchor_id, label, windows_of in zip(points[asks], ids[asks].tolist(), labels[asks], asked):
                wanted = [Best(w["low"], w["high"], k, np.zeros(0, np.int64), np.zeros(0, np.int64)) for w in windows_of]
                tree.search(anchor, anchor_id, label, same_label, wanted)
                found += [(anchor_id, w["of"], i, s) for w, best in zip(windows_of, wanted)
                          for i, s in zip(best.ids.tolist(), best.scores.tolist())]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "of", "found_id", "score"])

    ranked = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "found_id")
    return (cells.groupBy("tile", "block").applyInArrow(search, "anchor_id long, of long, found_id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, anchors: Column, k: int = 5) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``anchors`` says which rows are anchors.  An anchor's positives are the ``k`` other rows
    of its label with the highest scores; for each, up to ``k`` rows of other labels follow
    that score from 80 to 100 percent of the positive's score, the highest first.  Ties go
    to the smaller ``vec_id``.  Anchors or positives without such rows are absent.

    Rows with a null id or label, or with a null vector or component, or one that isn't
    finite, take no part, nor do vectors of another length than most.  Repeated rows count
    once; other columns are ignored; an empty table gives no rows.  Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    rows = stage(whole_vectors(vectors), "whole-vectors")
    total, asked = rows.count(), rows.where(anchors).count()
    blocks = max(1, -(-asked // ANCHORS_PER_BLOCK))
    # Of equal vectors with one label only the first k, and one more beside the anchor, can be among the best.
    copies = Window.partitionBy("point", "label").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    tiles = max(-(-total // ROWS_PER_TILE), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_PAGE)))
    dealt, tiles = with_tiles(distinct, tiles)
    tiled = stage(dealt, "tiles")

    def struct(of: Column, low: Column, high: Column) -> Column:
        return F.struct(of.cast("long").alias("of"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    everything = F.array(struct(F.lit(0), F.lit(-(1 << 63)), F.lit((1 << 63) - 1)))
    chosen = rows.where(anchors)
    positives = stage(search_tiles(tiled, tiles, chosen.withColumn("windows", everything), blocks, True, k)
                      .select(F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"), "score"), "positives")
    # The least whole score of at least 80 percent.
    least = F.expr(f"({LEAST_PERCENT} * score + if(score > 0, 99, 0)) div 100")
    ranges = positives.groupBy("vec_id").agg(F.collect_list(struct(F.col("positive_id"), least, F.col("score"))).alias("windows"))
    negatives = search_tiles(tiled, tiles, chosen.join(ranges, "vec_id"), blocks, False, k)
    return (negatives.join(positives.select(F.col("vec_id").alias("anchor_id"), F.col("positive_id").alias("of"),
                                            F.col("score").alias("positive_score")), ["anchor_id", "of"])
            .select("anchor_id", F.col("of").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
