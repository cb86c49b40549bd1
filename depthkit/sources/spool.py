"""Spool files: records saved as JSON after a failed table write.

A file holds one JSON object, or (older writers) a JSON array of records, and may
be pretty-printed over many lines. Files that do not parse are flagged, never
dropped, so an operator can inspect them. Records are kept as raw JSON text and
decoded against the target table's schema only when replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthkit.functions.json_text import STRICT_JSON, whole_list, whole_object
from depthkit.functions.numbers import json_long

_KEYS_DDL = "inst_id string, cycle_ts string, ts string"


def read_spool_dir(spark: SparkSession, directory: str, glob: str = "*.json") -> DataFrame:
    """Spool files of a folder as (path, prefix, text), one row per whole file."""
    # `wholetext` goes to `text()` itself: its keyword default would override an option.
    files = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .text(directory, wholetext=True))
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return files.select(F.col("_metadata.file_path").alias("path"),
                        F.regexp_extract(name, r"^(.*)_[0-9]{8}_[0-9]{6}\.json$", 1).alias("prefix"),
                        F.col("value").alias("text"))


def spool_records(files: DataFrame) -> DataFrame:
    """One row per record of each spool file, plus one flagged row per corrupt file. An empty list has
    no records.

    Columns: path, prefix, pos, record (raw JSON text), inst_id, cycle_ts, ts, corrupt.
    """
    text = F.col("text")
    records = F.coalesce(whole_list(text), F.when(whole_object(text, "ts string").isNotNull(), F.array(text)))
    exploded = files.select("path", "prefix", records.alias("_recs")).where(
        F.col("_recs").isNull() | (F.size("_recs") > 0)).select(
        "path", "prefix", F.posexplode_outer("_recs").alias("pos", "record"),
        F.col("_recs").isNull().alias("corrupt"))
    keys = F.from_json(F.col("record"), _KEYS_DDL, STRICT_JSON)
    return exploded.select(
        "path", "prefix", F.when(~F.col("corrupt"), F.col("pos")).cast("bigint").alias("pos"),
        "record", keys["inst_id"].alias("inst_id"),
        keys["cycle_ts"].try_cast("timestamp").alias("cycle_ts"),
        json_long(keys["ts"]).alias("ts"),
        "corrupt")
