"""Readers for the landed Parquet tables, always with explicit schemas.

Each table lives at `<data_dir>/<name>.parquet`. Reading with a declared
schema keeps jobs independent of file-level inference and lets Parquet prune
columns and push filters (for example `feed = 'books_full'`) into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthkit import schemas

_TABLE_SCHEMAS = {
    "responses": schemas.RESPONSES,
    "instruments": schemas.INSTRUMENTS,
    "spool_files": schemas.SPOOL_FILES,
    "snapshot_log": schemas.MARKET_SNAPSHOT_TABLE,
    "depth_log": schemas.DEPTH_SUMMARY_TABLE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table; known tables use their declared schema."""
    schema = _TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")
