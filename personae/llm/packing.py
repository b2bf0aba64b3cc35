"""Best-fit packing of whole documents into training sequences of fixed capacity.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces
and the gaps of open sequences are kept in order of size.  In each sweep the
longest pieces left look up their successor, the smallest gap that holds them;
their rank settles which piece gets which of several equal gaps, and the gaps
shrink accordingly.  Pieces without a successor open new sequences.

Pieces of equal length are interchangeable, so the sweeps run on runs: one row
per length with its number of pieces, never more rows than the capacity,
however large the corpus.  The pieces themselves stay distributed.  Each finds
its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from personae.llm.text import as_bytes, map_rows
from personae.llm.word_encoder import word_encoder
from personae.sources.storage import stage

CAPACITY = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, ordinal long"


def cut_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut only where they exceed ``capacity``.

    ``ordinal`` numbers the pieces of one length within a ``task``.
    """
    end = end_id.to_bytes(4, "little")

    def start():
        encoder, seen = word_encoder(tokenizer_file), Counter()

        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for doc_id, task, text in zip(batch.column("doc_id").to_pylist(), batch.column("task").to_pylist(),
                                          as_bytes(batch.column("text"))):
                ids = memoryview(encoder.encode(text) + end)
                for i in range(0, len(ids), 4 * capacity):
                    part = ids[i:i + 4 * capacity]
                    n = len(part) // 4
                    rows.append((doc_id, i // (4 * capacity), i // 4, n, zlib.crc32(part), task, seen[n]))
                    seen[n] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "ordinal"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        return cut

    return map_rows(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                     F.spark_partition_id().alias("task")), None, PIECE_SCHEMA, start)


class OpenSequences:
    """Groups of sequences filled alike, ordered by the gap they have left."""

    def __init__(self):
        self.sizes: list[int] = []
        self.groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, number)

    def add(self, gap: int, first: int, number: int) -> None:
        if gap and number:
            if not self.groups[gap]:
                bisect.insort(self.sizes, gap)
            self.groups[gap].append((first, number))

    def take_successor(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return a group with the smallest gap that holds ``length``."""
        at = bisect.bisect_left(self.sizes, length)
        if at == len(self.sizes):
            return None
        gap = self.sizes[at]
        first, number = self.groups[gap].pop()
        if not self.groups[gap]:
            self.sizes.pop(at)
        return gap, first, number


def plan_places(pieces_by_length: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for runs of equal pieces: (length, first rank, pieces per sequence, first sequence, offset).

    A row holds for the ranks from its first one up to the next row of that length.
    """
    places, gaps, sequences = [], OpenSequences(), 0
    for length in sorted(pieces_by_length, reverse=True):
        rank, left = 0, pieces_by_length[length]
        while left:
            found = gaps.take_successor(length)
            if found is None:
                each = capacity // length
                found = capacity, sequences, -(-left // each)
                sequences += found[2]
            gap, first, number = found
            # As in turn-by-turn best fit, a gap keeps taking pieces of this length while it can.
            each = gap // length
            whole = min(number, left // each)
            if whole:
                places.append((length, rank, each, first, capacity - gap))
                gaps.add(gap - each * length, first, whole)
                rank, left = rank + whole * each, left - whole * each
            if whole < number:
                rest = min(left, each - 1) if whole * each + left < number * each else 0
                if rest:
                    places.append((length, rank, rest, first + whole, capacity - gap))
                    gaps.add(gap - rest * length, first + whole, 1)
                    rank, left, whole = rank + rest, left - rest, whole + 1
                gaps.add(gap, first + whole, number - whole)
    return places


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to staged pieces (see ``cut_pieces``)."""
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    # At most one row per length reaches the planner.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_places(counts, capacity)), np.int64).reshape(-1, 5)
    starts = plan[:, 0] << 48 | plan[:, 1]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        _, first_rank, each, first, offset = plan[np.searchsorted(starts, length << 48 | rank, "right") - 1].T
        nth = rank - first_rank
        columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(first + nth // each), pa.array(offset + nth % each * length)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(firsts, ["task", "length"]).withColumn("rank", F.col("first_rank") + F.col("ordinal"))
    return map_rows(ranked, place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                   "sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """One row per piece with its sequence and its place there, gapless from 0.

    A null or empty text is a piece with the end id alone.  Repeated rows and rows
    without ``doc_id`` are packed like any other.  An empty table gives no rows.
    """
    return place_pieces(stage(cut_pieces(documents, tokenizer_file, capacity, end_id), "pieces"), capacity)
