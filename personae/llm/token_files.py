"""Token-id files: Parquet with one list of ids per document, in document order.

Layout: files hold consecutive ranges of ``doc_id``.  Ids are dictionary-encoded,
the other columns delta-encoded; row groups and pages are small enough that a
range of documents, or the columns without ids, can be read on their own through
the page indexes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from personae.llm.text import as_bytes, map_rows
from personae.llm.word_encoder import word_encoder

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
FILE_SCHEMA = "doc_id long, slice int, slice_start long, n_tokens long, ids array<int>"


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` (a new folder).

    One row per document row: a null text has only the end id, repeated ids keep
    one row each, a null ``doc_id`` comes first.  An empty table gives an empty file set.
    ``slice_start`` counts the ids before a document in its range of documents.
    """
    end = end_id.to_bytes(4, "little")

    def start():
        encoder, before = word_encoder(tokenizer_file), 0

        def encode(batch: pa.RecordBatch) -> dict:
            nonlocal before
            encoded = [encoder.encode(t) + end for t in as_bytes(batch.column("text"))]
            lengths = np.array([len(e) // 4 for e in encoded])
            ends = np.cumsum(lengths)
            ids = np.frombuffer(b"".join(encoded), np.int32)
            starts = before + ends - lengths
            before += int(ends[-1])
            return {"doc_id": batch.column("doc_id"), "slice": batch.column("slice"),
                    "slice_start": pa.array(starts), "n_tokens": pa.array(lengths),
                    "ids": pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(ids))}
        return encode

    # Texts are dealt into ranges before they are encoded: sampling the range
    # bounds reads its input twice, which must not encode it twice.
    ranged = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
              .withColumn("slice", F.spark_partition_id()))
    writer = map_rows(ranged, None, FILE_SCHEMA, start).write.mode("errorifexists")
    for key, value in {
        "compression": "zstd",
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size": PAGE_BYTES,
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#slice_start": "false",
        "parquet.enable.dictionary#n_tokens": "false",
    }.items():
        writer = writer.option(key, value)
    writer.parquet(path)


def read_token_files(spark: SparkSession, path: str, first_id: int | None = None,
                     last_id: int | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of the files with ``start``, the number of ids before each in the whole set.

    ``first_id`` and ``last_id`` bound the documents, and only their pages are read;
    without ids, the id column isn't read at all.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per slice, however many documents there are.
    totals = files.groupBy("slice").agg(F.sum("n_tokens").alias("slice_tokens"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("slice", F.coalesce(F.sum("slice_tokens").over(before), F.lit(0)).alias("offset"))
    rows = files
    if first_id is not None:
        rows = rows.where(F.col("doc_id") >= first_id)
    if last_id is not None:
        rows = rows.where(F.col("doc_id") <= last_id)
    return (rows.join(F.broadcast(offsets), "slice")
            .select("doc_id", (F.col("offset") + F.col("slice_start")).alias("start"), "n_tokens",
                    *(["ids"] if with_ids else [])))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as unsigned 32-bit integers."""
    def checksum(batch: pa.RecordBatch) -> dict:
        lists = batch.column("ids")
        ids = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<u4")
        bounds = lists.offsets.to_numpy().tolist()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
        return {"doc_id": batch.column("doc_id"), "start": batch.column("start"),
                "n_tokens": pa.array(np.diff(bounds).astype(np.int64)), "ids_crc32": pa.array(sums, pa.int64())}
    return map_rows(tokens, checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
