"""Spool jobs over the table of spooled files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthkit.sources.spool import spool_records
from depthkit.sources.tables import read_table


def spool_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spooled record (objects and legacy arrays), with corrupt files flagged."""
    return spool_records(read_table(spark, data_dir, "spool_files")).select(
        "path", "prefix", "pos", "inst_id", "cycle_ts", "ts", "corrupt")
