"""Removal of lines that many documents share.

Hashes of all lines are range-partitioned and sorted by (hash, document from the
largest id down, position), so equal lines stand together and the copy that stays
comes first.  One pass over each partition marks the others.  A line so common
that it spans partitions is settled through one summary row per partition.  What
comes out is not text but, per document, a compressed bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from personae.llm.text import as_bytes, map_rows
from personae.sources.storage import stage

LINE = ["h1", "h2", "doc_id", "text_key", "position"]
LINE_SCHEMA = "h1 long, h2 long, doc_id long, text_key long, position long"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line stripped of ASCII white space, A-Z lower-cased; None if shorter than ``min_chars``."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return key


def hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """A 128-bit hash of every long enough line with its document and position."""
    def hashed(batch: pa.RecordBatch) -> dict:
        digests, owners, positions = [], [], []
        for row, text in enumerate(as_bytes(batch.column("text"))):
            for position, line in enumerate(text.split(b"\n")):
                key = line_key(line, min_chars)
                if key is not None:
                    digests.append(xxhash.xxh3_128_digest(key))
                    owners.append(row)
                    positions.append(position)
        hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        rows = pa.array(owners, pa.int64())
        return {"h1": pa.array(hashes[:, 0]), "h2": pa.array(hashes[:, 1]),
                "doc_id": batch.column("doc_id").take(rows), "text_key": batch.column("text_key").take(rows),
                "position": pa.array(positions, pa.int64())}
    return map_rows(documents.where("doc_id is not null")
                    .select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.xxhash64("text").alias("text_key")), hashed, LINE_SCHEMA)


def mark_repeats(lines: DataFrame, min_docs: int) -> DataFrame:
    """Lines to drop, and the undecided lines at the edges of the sorted partitions.

    ``new_doc`` is 1 on the first line of each document within a run of equal lines.
    """
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True
        for batch in _with_end(batches):
            rows = [c.to_numpy() for c in batch.columns] if batch is not None else None
            if held is not None:
                rows = held if rows is None else [np.concatenate(c) for c in zip(held, rows)]
            if rows is None or not len(rows[0]):
                continue
            h1, h2, doc = rows[:3]
            new_line = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
            starts = np.flatnonzero(new_line)
            # The last run may go on in the next batch.
            cut = len(h1) if batch is None else starts[-1]
            held = [c[cut:] for c in rows]
            if not cut:
                continue
            new_doc = new_line | np.r_[True, doc[1:] != doc[:-1]]
            run = np.cumsum(new_line) - 1
            copies = np.add.reduceat(new_doc.astype(np.int64), starts)[run]
            edge = (run == 0) & first | (run == len(starts) - 1) & (batch is None)
            take = np.flatnonzero(((copies >= min_docs) & (doc != doc[starts][run]) | edge)[:cut])
            first = False
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[take]) for c in (*rows, new_doc.astype(np.int32), edge)], [*LINE, "new_doc", "edge"])
    order = ["h1", "h2", F.desc("doc_id")]
    return (lines.repartitionByRange(*order).sortWithinPartitions(*order, "position")
            .mapInArrow(sweep, LINE_SCHEMA + ", new_doc int, edge boolean"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def keep_bitmaps(documents: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` and ``keep`` for every document that loses lines.

    ``keep`` is a zlib-compressed bitmap, one bit per line, 1 for lines that stay;
    lines past its end stay too.
    """
    marked = stage(mark_repeats(stage(hash_lines(documents, min_chars), "line-hashes"), min_docs), "repeated-lines")
    # At most two runs of each partition are undecided, so this has few rows.
    totals = (marked.where("edge").groupBy("h1", "h2")
              .agg(F.sum("new_doc").alias("docs"), F.max("doc_id").alias("last_doc")))
    settled = (marked.where("edge").join(F.broadcast(totals), ["h1", "h2"])
               .where((F.col("docs") >= min_docs) & (F.col("doc_id") != F.col("last_doc"))))
    dropped = marked.where("not edge").select(LINE[2:]).union(settled.select(LINE[2:]))

    def compress(batch: pa.RecordBatch) -> dict:
        maps = []
        for positions in batch.column("positions"):
            dropped = positions.values.to_numpy()
            bits = np.ones(8 * (int(dropped.max()) // 8 + 1), np.uint8)
            bits[dropped] = 0
            maps.append(zlib.compress(np.packbits(bits).tobytes()))
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "keep": pa.array(maps, pa.binary())}
    return map_rows(dropped.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("positions")),
                    compress, "doc_id long, text_key long, keep binary")


def kept_lines(text: bytes, keep: bytes | None) -> tuple[bytes, int, int]:
    """The text without dropped lines, its number of lines before, and how many were dropped."""
    if keep is None:
        return text, text.count(b"\n") + 1, 0
    lines = text.split(b"\n")
    bits = np.ones(len(lines), np.uint8)
    stored = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    bits[:len(stored)] = stored
    kept = [line for line, bit in zip(lines, bits) if bit]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Every document row as the struct ``document`` with its new text, with ``n_lines`` and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased.  Lines whose key has ``min_chars`` code points or more and stands in
    ``min_docs`` documents or more go from all documents but that of the largest id.

    A null or empty text is one empty line; a null text stays null.  Rows without
    ``doc_id`` stay whole and don't count.  Rows that share a ``doc_id`` count as one
    document.  All columns of ``documents`` are carried, whatever their names.
    """
    keep = keep_bitmaps(documents, min_chars, min_docs)
    fields = documents.schema.fields
    schema = T.StructType([T.StructField("document", T.StructType(fields)), T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    names = [f.name for f in fields]

    def apply(batch: pa.RecordBatch) -> dict:
        document = batch.column("document")
        columns = dict(zip(names, document.flatten()))
        text = columns["text"]
        rows = [kept_lines(t, k) for t, k in zip(as_bytes(text), batch.column("keep").to_pylist())]
        missing = text.is_null().to_pylist()
        columns["text"] = pa.array([None if gone else r[0] for r, gone in zip(rows, missing)],
                                   pa.binary()).cast(text.type)
        return {"document": pa.StructArray.from_arrays(list(columns.values()), names),
                "n_lines": pa.array([r[1] for r in rows], pa.int64()),
                "n_dropped": pa.array([r[2] for r in rows], pa.int64())}

    # The bitmaps are the small side: hashed, so that texts are shuffled but never sorted.
    joined = (documents.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("document"),
                               F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
              .join(keep.hint("shuffle_hash"), ["doc_id", "text_key"], "left").select("document", "keep"))
    return map_rows(joined, apply, schema)
