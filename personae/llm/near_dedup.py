"""Near-duplicate documents: word-shingle sets linked from a Jaccard similarity on.

Documents with the same set form one class.  The classes' MinHash signatures are
cut into bands, and classes that agree on a band are candidates.  Candidates are
verified in sequence: a batch of signature positions at a time, a pair is pruned
once the posterior probability that it reaches the threshold falls below the
chosen miss probability.  Pairs that survive are verified on their whole sets.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from personae.llm.text import as_bytes, map_rows
from personae.operators.components import connected_components
from personae.sources.storage import stage

# A pair of similarity 0.8 misses all 25 bands of 5 with probability 5e-5, one of 0.85 with 5e-7.
BANDS, BAND_ROWS, SIGNATURE = 25, 5, 128
# Signature positions compared before each pruning decision.
CHECKPOINTS = (16, 32, 64, 128)
MISS_PROBABILITY = 1e-5
# Set elements that one task compares at once; larger buckets are cut into blocks.
BLOCK_SHINGLES = 4_000_000
# A set weighs as much as this many elements more, which bounds the sets in a block too.
SET_WEIGHT = 200


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


MULTIPLIERS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)
OFFSETS = mix(np.arange(1001, SIGNATURE + 1001, dtype=np.uint64))
WORD_FACTORS = mix(np.arange(2001, 2065, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: bytes, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer
    words than a shingle has one shingle of all of them, one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    n = min(words_each, len(words))
    size = len(words) - n + 1
    shingles = np.full(size, n, np.uint64)
    for i in range(n):
        shingles += hashes[i:i + size] * WORD_FACTORS[i]
    return np.unique(mix(shingles))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set under ``SIGNATURE`` hash functions."""
    lowest = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        hashed = np.multiply.outer(MULTIPLIERS, shingles[i:i + 4096])
        hashed += OFFSETS[:, None]
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return lowest >> np.uint64(16)


def sketch_documents(documents: DataFrame, words_each: int, carried: Sequence[str] = ()) -> DataFrame:
    """Size, 128-bit identity and band keys of each document's shingle set."""
    def sketch(batch: pa.RecordBatch) -> dict:
        sizes, identity, bands = [], [], []
        for text in as_bytes(batch.column("text")):
            shingles = shingle_set(text, words_each)
            lowest = signature(shingles)
            keys = lowest[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * WORD_FACTORS[:BAND_ROWS]
            bands.append(mix(keys.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64))
            sizes.append(len(shingles))
            identity.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        k1, k2 = np.frombuffer(b"".join(identity), np.int64).reshape(-1, 2).T
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * BANDS
        return {"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "k1": pa.array(k1), "k2": pa.array(k2),
                "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(bands)))}
    return map_rows(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried), sketch,
                    "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>", carried=carried)


@functools.cache
def least_matches(threshold: float, miss: float = MISS_PROBABILITY) -> tuple[int, ...]:
    """For each checkpoint, the fewest matching positions that keep a pair.

    With a uniform prior, m matches of k give the similarity a Beta(m+1, k-m+1)
    posterior.  It exceeds t with the probability that at most m of k+1 coins of
    bias t show heads.
    """
    least = []
    for k in CHECKPOINTS:
        reaches = 0.0
        for m in range(k + 1):
            reaches += math.comb(k + 1, m) * threshold**m * (1 - threshold)**(k + 1 - m)
            if reaches >= miss:
                break
        least.append(m)
    return tuple(least)


def verified_links(ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], threshold: float,
                   sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what the pairs of ``threshold`` similarity or more connect.

    One member after the other is compared with all members not yet connected to it,
    the most typical one first: it connects most of a group of copies at once, so
    later ones have little left to compare.  With ``sides``, only pairs from
    different sides are compared.
    """
    least, sizes = least_matches(threshold), np.array([len(s) for s in sets])
    group, links, done = np.arange(len(ids)), [], np.zeros(len(ids), bool)
    # Sets as places in one vocabulary, so that a table of flags tells what two have in common.
    places = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    in_one = np.zeros(sum(sizes), np.int64)
    typical = (signatures[:, None] == signatures[None, :32]).sum(axis=(1, 2))
    for one in np.argsort(-typical, kind="stable"):
        done[one] = True
        rest = ~done & (group != group[one])
        if sides is not None:
            rest &= sides != sides[one]
        rest = np.flatnonzero(rest)
        # Sets of too different sizes can't reach the threshold.
        rest = rest[np.minimum(sizes[rest], sizes[one]) >= threshold * np.maximum(sizes[rest], sizes[one]) - 1e-9]
        matches, seen = np.zeros(len(rest), np.int64), 0
        for checked, needed in zip(CHECKPOINTS, least):
            if not len(rest):
                break
            matches += (signatures[rest, seen:checked] == signatures[one, seen:checked]).sum(axis=1)
            keep = matches >= needed
            rest, matches, seen = rest[keep], matches[keep], checked
        if not len(rest):
            continue
        in_one[places[one]] = 1
        starts = np.cumsum(sizes[rest]) - sizes[rest]
        shared = np.add.reduceat(in_one[np.concatenate([places[i] for i in rest])], starts)
        in_one[places[one]] = 0
        for other in rest[100 * shared >= round(100 * threshold) * (sizes[one] + sizes[rest] - shared)]:
            if group[other] != group[one]:
                links.append((int(ids[one]), int(ids[other])))
                group[group == group[other]] = group[one]
    return links


def _then_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def link_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Verified links ``a``, ``b`` within each (bucket, left, right) of ``members``.

    Where ``left`` and ``right`` differ, they name two blocks of a large bucket, and
    only pairs across them are compared.
    """
    key = ["bucket", "left", "right"]

    def link_group(rows: pa.Table, crossing: bool) -> list[tuple[int, int]]:
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        sides = rows.column("block").to_numpy() if crossing else None
        return verified_links(rows.column("doc_id").to_numpy(), signatures, sets, threshold, sides)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in _then_end(batches):
            held += [batch] if batch is not None else []
            rows = pa.Table.from_batches(held) if held else None
            if not rows:
                continue
            keys = np.stack([rows.column(k).to_numpy() for k in key])
            starts = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, rows.num_rows].tolist()
            if batch is not None:
                starts.pop()  # the last group may go on in the next batch
            held = rows.slice(starts[-1]).to_batches()
            links = [x for a, b in zip(starts, starts[1:]) if b - a > 1
                     for x in link_group(rows.slice(a, b - a), keys[1, a] != keys[2, a])]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])
    return members.repartition(*key).sortWithinPartitions(*key).mapInArrow(link, "a long, b long")


def candidate_buckets(classes: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``bucket``, ``doc_id`` and blocks of the classes that agree on a band.

    Bands that hold the same classes are one bucket.  A bucket of more than
    ``block_shingles`` set elements (see ``SET_WEIGHT``) is cut into blocks, and every pair of blocks
    meets in a task of its own.
    """
    bands = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    full = (bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("n_shingles") + SET_WEIGHT).alias("total"),
                                      F.bit_xor(F.xxhash64("doc_id")).alias("x1"),
                                      F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("x2"))
            .where("n > 1").groupBy("n", "total", "x1", "x2").agg(F.min("band").alias("band"))
            .select("band", F.ceil(F.col("total") / block_shingles).cast("int").alias("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (bands.join(full, "band")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .select(F.col("band").alias("bucket"), "doc_id", "block", other.alias("other"))
            .select("bucket", "doc_id", "block", F.least("block", "other").alias("left"),
                    F.greatest("block", "other").alias("right")))


def shingle_sets(documents: DataFrame, words_each: int) -> DataFrame:
    """Whole shingle sets and one-byte signature values of documents."""
    def build(batch: pa.RecordBatch) -> dict:
        sets = [shingle_set(t, words_each) for t in as_bytes(batch.column("text"))]
        return {"doc_id": batch.column("doc_id"), "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
                "signature": pa.array([signature(s).astype(np.uint8).tobytes() for s in sets], pa.binary())}
    return map_rows(documents, build, "doc_id long, shingles binary, signature binary")


def near_duplicates(documents: DataFrame, words_each: int = 5, threshold: float = 0.8,
                    block_shingles: int = BLOCK_SHINGLES, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document row.

    Documents are linked when their sets of ``words_each``-word shingles have a
    Jaccard similarity of ``threshold`` (in hundredths) or more; ``component_id`` is
    the smallest id reachable over links, and its document is the one to keep.

    Texts without words (null, empty or blank) are linked with nothing.  Repeated
    rows are copies of each other.  A row without ``doc_id`` has no component and is kept.
    ``carried`` names further long columns to return.
    """
    sketches = stage(sketch_documents(documents, words_each, carried), "sketches")
    classes = stage(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("k1", "k2")
                    .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                         F.first("bands").alias("bands")), "copy-classes")
    # Of two different sets the smaller one has at most n of n + 1 elements: tiny sets only have exact copies.
    percent = round(100 * threshold)
    linkable = classes.where(F.col("n_shingles") * (100 - percent) >= percent)
    members = stage(candidate_buckets(linkable, block_shingles), "candidates")
    texts = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .join(members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi"))
    links = link_buckets(members.join(shingle_sets(texts, words_each), "doc_id"), threshold)
    components = connected_components(links)
    labels = stage(classes.join(components, classes.doc_id == components.node, "left")
                   .select("k1", "k2", F.coalesce("component", "doc_id").alias("component_id")), "class-labels")
    component = F.coalesce("component_id", "doc_id")
    return (sketches.join(labels, ["k1", "k2"], "left")
            .select("doc_id", *carried, "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
