"""Response-level jobs: acceptance, envelopes, winners and fetch-time stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthkit import CYCLE_KEY, FEEDS
from depthkit.functions.clock import local_date_time
from depthkit.functions.json_text import STRICT_JSON
from depthkit.operators.responses import (align_feeds, aligned_ids,
                                          current_responses, is_accepted, with_envelope)
from depthkit.sources.tables import responses


def accept_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that succeeded at the HTTP and the exchange API level, once per fetch."""
    return (responses(spark, data_dir).where(is_accepted())
            .select("fetch_id", *CYCLE_KEY, "feed", "fetched_at")
            .dropDuplicates(["fetch_id"]))


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope of every fetch: whether the body is a JSON object, its code, msg and
    the number of elements in `data`."""
    env = with_envelope(responses(spark, data_dir))
    data = F.from_json(F.col("body"), "data array<string>", STRICT_JSON)["data"]
    return (env.select("fetch_id", "feed", "parsed", "code", "msg",
                       F.when(F.col("parsed"), F.size(data)).cast("bigint").alias("n_data"))
            .dropDuplicates(["fetch_id"]))


def _json_type(first_char):
    return (F.when(first_char == "{", "object").when(first_char == "[", "array")
            .when(first_char == '"', "string").when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "n", "null").otherwise("number"))


def head_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON type of data[0] of each accepted response (null when data is empty or
    not an array)."""
    r = responses(spark, data_dir).where(is_accepted())
    as_array = F.from_json(F.col("body"), "data array<string>", STRICT_JSON)["data"]
    raw = F.from_json(F.col("body"), "data string", STRICT_JSON)["data"]
    head_type = F.when(F.size(as_array) > 0, _json_type(F.substring(raw, 2, 1)))
    return r.select("fetch_id", "feed", head_type.alias("head_type")).dropDuplicates(["fetch_id"])


def dedup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current response per (cycle, feed) with its number of distinct attempts."""
    return current_responses(responses(spark, data_dir))


def align_feeds_job(spark: SparkSession, data_dir: str, feeds=FEEDS) -> DataFrame:
    """Cycles whose required feeds all have a winning response, with their fetch ids."""
    return aligned_ids(align_feeds(responses(spark, data_dir), feeds), feeds)


def ingest_time(spark: SparkSession, data_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Local wall-clock date and time of each accepted fetch in `zone`."""
    date, time = local_date_time(F.col("fetched_at"), zone)
    return (responses(spark, data_dir).where(is_accepted())
            .select("fetch_id", date.alias("date"), time.alias("time"))
            .dropDuplicates(["fetch_id"]))
