"""Exactly-once micro-batch sinks for ``foreachBatch``.

Each micro-batch writes its rows to a folder named after its epoch, in
overwrite mode.  After a crash Spark replays the unfinished epoch with the
same id and the same input (offsets are logged before processing), so the
replay replaces that folder instead of adding a second copy.  Readers take
the union of all epochs, or fold increments and upserts by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from personae.sources.storage import exists

EPOCH = "epoch"


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to its own epoch folder, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{EPOCH}={epoch_id}")


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written to an epoch sink (with the ``epoch`` column)."""
    full = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
