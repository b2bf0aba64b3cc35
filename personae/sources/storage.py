"""Small Hadoop-filesystem helpers, so paths work on HDFS and object stores alike."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from personae.session import fresh_name, shared_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file whole under a name that is still free; False if it is taken.

    The text goes to a file of its own first and is then renamed, so nobody reads half
    of it, and of several writers only one gets the name.
    """
    fs, target = _fs_path(spark, path)
    if fs.exists(target):
        return False
    jvm = spark.sparkContext._jvm
    fresh = jvm.org.apache.hadoop.fs.Path(f"{path}.{fresh_name('new')}")
    out = fs.create(fresh, True)
    out.write(bytearray(text.encode()))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwriting = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(fresh), fs.makeQualified(target), no_overwriting)
        return True
    except Py4JJavaError as error:
        fs.delete(fresh, False)
        if fs.exists(target):
            return False
        raise error


def read_small(spark: SparkSession, path: str) -> str:
    """The text of a small file, read by Spark's driver alone."""
    fs, p = _fs_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(source)).decode()
    finally:
        source.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is missing."""
    fs, p = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


def size_in_bytes(df: DataFrame) -> int:
    """Size of a staged table's files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging output)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def stage_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` (a new folder) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the staged files instead of
    recomputing, or re-calling, everything upstream) and lets later steps
    reuse one materialisation.
    """
    base = folder or f"{shared_dir(df.sparkSession)}/personae/staging"
    return stage_at(df, f"{base}/{fresh_name(name)}")


STAGE_DATABASE = "personae_stage"


def stage_bucketed(df: DataFrame, name: str, keys: list[str], buckets: int,
                   folder: str | None = None) -> DataFrame:
    """Write ``df`` once as a table bucketed (and sorted) by ``keys``; return it.

    A join on ``keys`` then reads this side in place and shuffles only the
    other side into the same buckets, which pays off when the table is
    joined again and again, as by every micro-batch of a stream.
    """
    spark = df.sparkSession
    base = folder or f"{shared_dir(spark)}/personae/staging"
    table_name = fresh_name(name).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGE_DATABASE}")
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", f"{base}/{table_name}").saveAsTable(f"{STAGE_DATABASE}.{table_name}"))
    return spark.table(f"{STAGE_DATABASE}.{table_name}")
