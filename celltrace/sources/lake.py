"""Reading the raw Parquet tables with their declared schemas.

A data folder holds one Parquet file or directory per table, named
``<table>.parquet``.  Every read passes the declared schema, so nothing is
inferred and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from celltrace import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, with the given schema when there is one, else the footer schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "sip_invite"), schemas.CALLS)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "ebs"), schemas.EVENTS)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "call_csv_lines"), schemas.CSV_LINES)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "user_profiles"), schemas.USERS)


def read_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "user_updates"), schemas.USER_UPDATES)


def from_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A typed table from literal rows (small lookup data, tests, seeds)."""
    return spark.createDataFrame(rows, schema)
