"""Approximate nearest neighbours by multi-index hashing.

A rotation learned on a bounded sample turns vectors into binary codes that keep
near vectors near.  Codes are cut into substrings, and each substring has an index
from its value to the vectors that have it.  Two codes within a Hamming radius
agree in some substring up to that radius's share, so looking up the values near
each substring of a query finds every code within the radius.  These are then
ranked by the distance of the original vectors.

Vectors and queries are dealt into blocks of bounded size.  Each task indexes one
block of vectors for one block of queries and returns its nearest ones only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

# Vectors to learn the codes from, at most about so many.
SAMPLE = 10_000
CODE_BITS, SUBSTRING_BITS = 64, 8
# Share of true neighbours in the sample that the search radius takes in.
RADIUS_COVERS = 0.985
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 2_048
BY_WEIGHT = np.argsort(np.bitwise_count(np.arange(256, dtype=np.uint8)), kind="stable").astype(np.uint8)
WITHIN = np.cumsum([1, 8, 28, 56, 70, 56, 28, 8, 1])  # byte values with up to so many bits set


@dataclass
class Coder:
    """Binary codes: the signs of centred, projected and rotated vectors."""

    mean: np.ndarray
    projection: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.mean) @ self.projection > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS))), axis=1)


def learn_codes(sample: np.ndarray, k: int, rotations: int = 30) -> Coder:
    """Fit the rotation that loses least when only signs are kept, and the radius that finds neighbours."""
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(sample.T - mean[:, None]).reshape(len(mean), -1))
    axes = axes[:, np.argsort(-values)][:, :CODE_BITS]
    flat = (sample - mean) @ axes
    rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rotations):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ rotation))
        rotation = left @ right
    coder = Coder(mean, axes @ rotation, 0)
    codes, probes = coder.encode(sample), rng.permutation(len(sample))[:200]
    apart = []
    for i in probes:
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        near = np.argsort(distance)[1:k + 1]
        apart += np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1).tolist()
    coder.radius = int(np.quantile(apart, RADIUS_COVERS, method="higher")) if apart else 0
    return coder


class MultiIndex:
    """One index per substring: vectors in order of its value, and where each value starts."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All vectors whose code differs from ``code`` in at most ``radius`` bits."""
        parts = len(code)
        share, extra = divmod(radius, parts)
        hit = np.zeros(len(self.codes), bool)
        for i, value in enumerate(code):
            # By the pigeonhole principle, all but the first ``extra`` + 1 substrings may differ by one bit less.
            most = min(share if i <= extra else share - 1, 8)
            if most < 0:
                continue
            order, starts = self.order[i], self.starts[i]
            for near in (BY_WEIGHT[:WITHIN[most]] ^ value).tolist():
                hit[order[starts[near]:starts[near + 1]]] = True
        found = np.flatnonzero(hit)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (``vec_id``, ``embedding``) with finite components, not all zero, of the usual length."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0)).distinct()


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, sample: int = SAMPLE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    ``vec_id``.  A query never finds rows of its own id.  Vectors that are null, zero
    or hold null or non-finite components take no part, nor do those of another
    length than most; repeated rows count once.  With fewer than ``k`` other vectors,
    all are returned; an empty table gives no rows.
    """
    usable = usable_vectors(vectors)
    total, asked = usable.count(), usable_vectors(queries)
    n_queries = asked.count()
    share = min(1.0, sample / max(total, 1))
    learned = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < share * 1_000_003).select("embedding").collect()
    if not learned:
        learned = usable.select("embedding").limit(1).collect()
    coder = learn_codes(np.array([r["embedding"] for r in learned]), k) if len(learned) > 1 else None

    # Of equal vectors only the first k + 1 ids can be among the nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    row_blocks, query_blocks = -(-total // VECTORS_PER_BLOCK) or 1, -(-n_queries // QUERIES_PER_BLOCK) or 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int, is_query: bool) -> DataFrame:
        return df.select("vec_id", "embedding", F.lit(is_query).alias("is_query"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))
    cells = dealt(rows, "row_block", row_blocks, "query_block", query_blocks, False).unionByName(
        dealt(asked, "query_block", query_blocks, "row_block", row_blocks, True))

    def search(cell: pa.Table) -> pa.Table:
        ids = cell.column("vec_id").to_numpy()
        flat = cell.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        points, asks = flat.reshape(len(ids), -1), cell.column("is_query").to_numpy()
        own, own_ids = points[~asks], ids[~asks]
        index = MultiIndex(coder.encode(own)) if coder and len(own) else None
        found = []
        for query, query_id in zip(points[asks], ids[asks]):
            if index is None:
                near = np.arange(len(own))
            else:
                code, radius = coder.encode(query[None])[0], coder.radius
                near = index.within(code, radius)
                # Where a query has few neighbours, the radius grows until it has enough.
                while len(near) <= k and radius < 8 * len(code):
                    radius = min(2 * radius + 1, 8 * len(code))
                    near = index.within(code, radius)
            near = near[own_ids[near] != query_id]
            distance = np.sqrt(((own[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((own_ids[near], distance))[:k]
            found += [(query_id, own_ids[near[i]], distance[i]) for i in best]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (cells.groupBy("row_block", "query_block").applyInArrow(search, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
