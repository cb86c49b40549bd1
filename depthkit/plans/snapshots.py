"""Snapshot-level jobs: typed feeds, validity and market snapshot reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthkit import CYCLE_KEY, FEEDS
from depthkit.functions.clock import utc_date, utc_time
from depthkit.functions.numbers import json_double, json_long
from depthkit.operators import books, snapshot
from depthkit.operators.responses import winning_responses
from depthkit.plans.core import snapshot_cycles, snapshots_from
from depthkit.schemas import CANDLE_DDL, CANDLE_NUMBERS, TICKER_DDL, TICKER_NUMBERS, TICKER_TEXT
from depthkit.sources.tables import responses

SNAPSHOT_FEEDS = ("order_book", "candlestick", "ticker")


def top_levels(spark: SparkSession, data_dir: str, depth: int = snapshot.TOP_DEPTH) -> DataFrame:
    """Per winning top book and side: levels given and levels kept (the first `depth`)."""
    win = winning_responses(responses(spark, data_dir), "order_book")
    ob = snapshot.top_book(F.col("body"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.size(ob[f"{s}s"]).alias("n_raw"))
                      for s in ("ask", "bid")])
    return (win.where(ob.isNotNull()).select(*CYCLE_KEY, F.inline(sides))
            .where(F.col("n_raw").isNotNull())
            .select(*CYCLE_KEY, "side", F.col("n_raw").cast("bigint").alias("n_raw"),
                    F.least(F.col("n_raw"), F.lit(depth)).cast("bigint").alias("n_kept")))


def book_levels(spark: SparkSession, data_dir: str, depth: int = snapshot.TOP_DEPTH) -> DataFrame:
    """Typed first `depth` levels of each side of every winning top book, one row each."""
    win = winning_responses(responses(spark, data_dir), "order_book")
    ob = snapshot.top_book(F.col("body"))

    def tagged(side: str):
        return F.transform(snapshot.typed_top_side(ob[f"{side}s"], depth), lambda x, i: F.struct(
            F.lit(side).alias("side"), i.cast("bigint").alias("pos"), x["price"].alias("price"),
            x["quantity"].alias("quantity"), x["num_orders"].alias("num_orders")))
    both = F.concat(F.coalesce(tagged("ask"), F.array()), F.coalesce(tagged("bid"), F.array()))
    return win.select(*CYCLE_KEY, F.inline(both))


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning candle of each cycle, typed; unclosed candles included."""
    win = winning_responses(responses(spark, data_dir), "candlestick")
    fields = snapshot.candle_fields(F.col("body"))
    return (win.withColumns(fields).where(F.col("_candle").isNotNull())
            .select(*CYCLE_KEY, "candle_ts", *CANDLE_NUMBERS, "confirm"))


def tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning ticker of each cycle: two text fields, thirteen numbers and ts."""
    win = winning_responses(responses(spark, data_dir), "ticker")
    fields = snapshot.ticker_fields(F.col("body"))
    return (win.withColumns(fields).where(F.col("_ticker").isNotNull())
            .select(*CYCLE_KEY, "ts", *TICKER_TEXT, *TICKER_NUMBERS))


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per winning candle or ticker: values considered and values that fail to convert."""
    r = responses(spark, data_dir)
    candle = snapshot.head(F.col("body"), CANDLE_DDL)
    c = (winning_responses(r, "candlestick").where(candle.isNotNull())
         .select("fetch_id", *CYCLE_KEY, F.lit("candlestick").alias("feed"),
                 F.lit(8).cast("bigint").alias("n_values"),
                 sum(json_double(F.get(candle, i)).isNull().cast("int") for i in range(8))
                 .cast("bigint").alias("n_bad")))
    ticker = snapshot.head(F.col("body"), TICKER_DDL)
    bad = json_long(ticker["ts"]).isNull().cast("int")
    for name in TICKER_NUMBERS:
        bad = bad + json_double(ticker[name]).isNull().cast("int")
    t = (winning_responses(r, "ticker").where(ticker.isNotNull())
         .select("fetch_id", *CYCLE_KEY, F.lit("ticker").alias("feed"),
                 F.lit(len(TICKER_NUMBERS) + 1).cast("bigint").alias("n_values"),
                 bad.cast("bigint").alias("n_bad")))
    return c.unionByName(t)


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing validity of each winning payload of every complete cycle."""
    checked = books.with_book_checks(snapshot_cycles(responses(spark, data_dir)))
    flags = F.array(*[F.struct(F.lit(f).alias("feed"), F.col(c).alias("valid")) for f, c in
                      zip(FEEDS, ("order_book_ok", "candlestick_ok", "ticker_ok", "lenient"))])
    return checked.select(*CYCLE_KEY, F.inline(flags))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC date and time text of each winning ticker's whole-millisecond ts."""
    win = winning_responses(responses(spark, data_dir), "ticker")
    ts = json_long(snapshot.head(F.col("body"), TICKER_DDL)["ts"])
    return (win.select(*CYCLE_KEY, ts.alias("ts")).where(F.col("ts").isNotNull())
            .select(*CYCLE_KEY, "ts", utc_date("ts").alias("date"), utc_time("ts").alias("time")))


def ingest_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated market snapshots of every complete cycle (flat form)."""
    return snapshots_from(snapshot_cycles(responses(spark, data_dir)))


def snapshot_three_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of cycles whose top book, candle and ticker won, whatever the deep book did."""
    return snapshots_from(snapshot_cycles(responses(spark, data_dir), SNAPSHOT_FEEDS))


def snapshot_levels_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored top-book levels of market snapshots, one row per side and level."""
    snaps = ingest_market_snapshots(spark, data_dir)

    def tagged(side: str):
        return F.transform(F.col(f"{side}s"), lambda x, i: F.struct(
            F.lit(side).alias("side"), i.cast("bigint").alias("pos"), x["price"].alias("price"),
            x["quantity"].alias("quantity"), x["num_orders"].alias("num_orders")))
    return snaps.select(*CYCLE_KEY, "ts", F.inline(F.concat(tagged("ask"), tagged("bid"))))


def repeated_ticker_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot timestamps held by more than one cycle of an instrument (stale tickers)."""
    return (ingest_market_snapshots(spark, data_dir)
            .groupBy("inst_id", "ts")
            .agg(F.count(F.lit(1)).alias("n_cycles"), F.min("cycle_ts").alias("first_cycle"),
                 F.max("cycle_ts").alias("last_cycle"))
            .where(F.col("n_cycles") > 1))


def stamp_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep books of snapshot cycles, stamped with the ticker's ts; book_ts is their own."""
    cycles = snapshot_cycles(responses(spark, data_dir)).where(snapshot.snapshot_ok())
    return (cycles.withColumn("book", books.deep_book(F.col("books_full.body"))).where("book is not null")
            .select(*CYCLE_KEY, "ts", json_long(F.col("book.ts")).alias("book_ts")))


def book_ts_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds between a deep book's own ts and the ticker ts that replaces it."""
    return (stamp_depth(spark, data_dir).where(F.col("book_ts").isNotNull())
            .withColumn("skew_ms", F.try_subtract("book_ts", "ts")))


def spread_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and UTC minute of the ticker ts: the best ask and bid of the
    minute's last snapshot, their spread and mid price, and the mean and widest
    spread over all snapshots of the minute.

    One aggregation on (inst_id, minute), combined before the shuffle, so a busy
    instrument spreads over its minutes instead of landing in one task.
    """
    snaps = ingest_market_snapshots(spark, data_dir).select(
        "inst_id", "cycle_ts", "ts", "askPx", "bidPx",
        F.date_trunc("minute", F.timestamp_millis("ts")).alias("minute"),
        (F.col("askPx") - F.col("bidPx")).alias("spread"))
    last = F.max_by(F.struct("askPx", "bidPx", "spread"), F.struct("ts", "cycle_ts"))
    return (snaps.groupBy("inst_id", "minute")
            .agg(F.count(F.lit(1)).alias("n_snapshots"), last.alias("last"),
                 F.avg("spread").alias("avg_spread"), F.max("spread").alias("max_spread"))
            .select("inst_id", "minute", "n_snapshots",
                    F.col("last.askPx").alias("ask"), F.col("last.bidPx").alias("bid"),
                    F.col("last.spread").alias("spread"),
                    ((F.col("last.askPx") + F.col("last.bidPx")) / 2).alias("mid"),
                    "avg_spread", "max_spread"))
