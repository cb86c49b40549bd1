"""Price bars of several lengths, rolled up from the landed one-minute candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthkit.plans.snapshots import candles
from depthkit.schemas import CANDLE_NUMBERS

BAR_MINUTES = (5, 60, 1440)


def roll_up(minutes: DataFrame, lengths: Sequence[int] = BAR_MINUTES) -> DataFrame:
    """One bar for each instrument, length in minutes and time span with a usable candle.

    Several cycles can show the same minute. A closed candle then counts before an open one, and
    the later cycle's before an earlier one's. Candles that lack their time or a number are left out.
    """
    closed = F.coalesce(F.col("confirm") == "1", F.lit(False))
    once = (minutes.dropna(subset=["candle_ts", *CANDLE_NUMBERS]).withColumn("closed", closed)
            .groupBy("inst_id", "candle_ts")
            .agg(F.max_by(F.struct(*CANDLE_NUMBERS, "closed"), F.struct("closed", "cycle_ts")).alias("c"))
            .select("inst_id", "candle_ts", "c.*"))
    span = F.col("length") * 60_000
    return (once.withColumn("length", F.explode(F.lit(list(lengths)).cast("array<bigint>")))
            .groupBy("inst_id", "length", (F.col("candle_ts") - F.pmod("candle_ts", span)).alias("bar_ts"))
            .agg(F.min_by("open", "candle_ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "candle_ts").alias("close"),
                 *(F.sum(c).alias(c) for c in ("volume", "volCcy", "volCcyQuote")),
                 F.count(F.lit(1)).alias("minutes"), F.count_if("closed").alias("closed")))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute, hourly and daily bars of all landed candles, with the number of minutes they rest on."""
    return roll_up(candles(spark, data_dir))
