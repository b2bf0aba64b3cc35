"""Fixed-schema readers for the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers always pass the declared schema, so a nested read of
``person_records`` only touches the allow-listed person leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from personae import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path pattern a file stream can watch for one table of a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users_names_data")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_records")


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_payloads")


def read_name_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_responses")


def read_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_batches")
