"""Helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def map_rows(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | dict], schema: str | StructType,
             start: Callable[[], Callable] | None = None, rows: int = 10_000,
             carried: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``, at most ``rows`` rows at a time.

    With ``start``, ``start()`` is called once per task and returns the function
    for that task's batches, so a task can load a model or keep running totals.
    Where ``fn`` gives one row per row, the ``carried`` columns (long) go along with it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start() if start else fn
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                out = apply(part)
                if isinstance(out, dict):
                    out = pa.RecordBatch.from_pydict(out | {c: part.column(c) for c in carried})
                yield out
    return df.mapInArrow(run, ", ".join([schema, *(f"{c} long" for c in carried)]) if carried else schema)


class RecentCache(dict):
    """A dict that computes missing values and forgets those not used lately.

    It holds at most two generations of ``limit`` entries: when the younger one
    is full it replaces the older one, and entries looked up again move over.
    Results never depend on what is remembered, only the time does.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
