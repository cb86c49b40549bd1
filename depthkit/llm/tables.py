"""Reading tables, and joining small ones, for all operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a table of keys and a few numbers is sent to every executor (some tens of MB).
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_if_counted(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a table, best a computed one, for broadcast if it has few rows; else Spark joins it by a shuffle."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
