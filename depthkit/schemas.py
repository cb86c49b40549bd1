"""Explicit schemas of the landed inputs, the wire bodies and the output tables."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

# ---- landed inputs -------------------------------------------------------

RESPONSES = StructType([
    StructField("fetch_id", LongType()),
    StructField("inst_id", StringType()),
    StructField("cycle_ts", TimestampType()),
    StructField("feed", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("landed_at", TimestampType()),
])

INSTRUMENTS = StructType([
    StructField("inst_id", StringType()),
    StructField("inst_type", StringType()),
    StructField("base_ccy", StringType()),
    StructField("quote_ccy", StringType()),
    StructField("tick_sz", StringType()),
    StructField("lot_sz", StringType()),
    StructField("min_sz", StringType()),
    StructField("state", StringType()),
    StructField("list_ts", LongType()),
])

SPOOL_FILES = StructType([
    StructField("path", StringType()),
    StructField("prefix", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("text", StringType()),
])

# ---- wire bodies (every leaf read as text; numbers may be bare or quoted) --

ENVELOPE_DDL = "code string, msg string"

BOOK_DDL = ("data array<struct<ts: string, asks: array<array<string>>, "
            "bids: array<array<string>>>>")

CANDLE_DDL = "data array<array<string>>"

TICKER_NUMBERS = ("last", "lastSz", "askPx", "askSz", "bidPx", "bidSz", "open24h", "high24h",
                  "low24h", "volCcy24h", "vol24h", "sodUtc0", "sodUtc8")
TICKER_TEXT = ("instType", "instId")
TICKER_DDL = ("data array<struct<ts: string, instType: string, instId: string, "
              + ", ".join(f"{n}: string" for n in TICKER_NUMBERS) + ">>")

CANDLE_NUMBERS = ("open", "high", "low", "close", "volume", "volCcy", "volCcyQuote")

# ---- output records --------------------------------------------------------

TOP_LEVEL = StructType([
    StructField("price", DoubleType()),
    StructField("quantity", DoubleType()),
    StructField("num_orders", LongType()),
])

SNAPSHOT_DATA_FIELDS = (
    [StructField("bids", ArrayType(TOP_LEVEL)), StructField("asks", ArrayType(TOP_LEVEL))]
    + [StructField(n, DoubleType()) for n in CANDLE_NUMBERS]
    + [StructField("confirm", StringType())]
    + [StructField(n, StringType()) for n in TICKER_TEXT]
    + [StructField(n, DoubleType()) for n in TICKER_NUMBERS]
)
SNAPSHOT_DATA = StructType(SNAPSHOT_DATA_FIELDS)
SNAPSHOT_DATA_COLUMNS = tuple(f.name for f in SNAPSHOT_DATA_FIELDS)

KEY_FIELDS = [StructField("inst_id", StringType()), StructField("cycle_ts", TimestampType())]
STAMP_FIELDS = [StructField("ts", LongType()), StructField("date", StringType()),
                StructField("time", StringType())]

# Flat form of a market snapshot, as the jobs return it.
SNAPSHOT_FLAT = StructType(KEY_FIELDS + STAMP_FIELDS + SNAPSHOT_DATA_FIELDS)

# Table form: the record fields nested in `data`, as the warehouse stores it.
MARKET_SNAPSHOT_TABLE = StructType(
    KEY_FIELDS
    + [StructField("ts", LongType(), False, {"comment": "Ticker time, epoch milliseconds"}),
       StructField("date", StringType(), True, {"comment": "UTC date of ts, YYYY-MM-DD"}),
       StructField("time", StringType(), True, {"comment": "UTC time of ts, HH:MM:SS"}),
       StructField("data", SNAPSHOT_DATA, False,
                   {"comment": "Top 25 book levels per side, latest candle and ticker"})])

RANGE_DOUBLE = StructType([StructField("min", DoubleType()), StructField("max", DoubleType())])
RANGE_LONG = StructType([StructField("min", LongType()), StructField("max", LongType())])
CLUSTER = StructType([StructField("price", DoubleType()), StructField("vol", DoubleType()),
                      StructField("cnt", DoubleType())])

STAT_FIELDS = (
    [StructField(n, DoubleType()) for n in (
        "med_vol_ask", "med_vol_bid", "med_cnt_ask", "med_cnt_bid", "wavg_vol_ask",
        "wavg_vol_bid", "wavg_cnt_ask", "wavg_cnt_bid", "entropy", "tot_vol_ask", "tot_vol_bid")]
    + [StructField("rng_vol_ask", RANGE_DOUBLE), StructField("rng_vol_bid", RANGE_DOUBLE),
       StructField("rng_cnt_ask", RANGE_LONG), StructField("rng_cnt_bid", RANGE_LONG)]
)
CLUSTER_FIELDS = [StructField("cent_ask", ArrayType(CLUSTER)),
                  StructField("cent_bid", ArrayType(CLUSTER))]
STAT_COLUMNS = tuple(f.name for f in STAT_FIELDS)
CLUSTER_COLUMNS = tuple(f.name for f in CLUSTER_FIELDS)

_STAT_COMMENTS = {
    "med_vol": "Median level volume", "med_cnt": "Median orders per level",
    "wavg_vol": "Volume-weighted mean price", "wavg_cnt": "Order-count-weighted mean price",
    "tot_vol": "Total volume", "rng_vol": "Price band holding the volume fraction",
    "rng_cnt": "Order-count values covering the level fraction",
    "cent": "Price clusters: centre price, summed volume, summed orders",
}


def _commented(field: StructField) -> StructField:
    if field.name == "entropy":
        note = "Shannon entropy in bits of volume shares, both sides pooled"
    else:
        stem, side = field.name.rsplit("_", 1)
        note = f"{_STAT_COMMENTS[stem]}, {'asks' if side == 'ask' else 'bids'}"
    return StructField(field.name, field.dataType, True, {"comment": note})


DEPTH_SUMMARY_TABLE = StructType(
    KEY_FIELDS + STAMP_FIELDS + [_commented(f) for f in STAT_FIELDS + CLUSTER_FIELDS])

REJECTS_TABLE = StructType(KEY_FIELDS + [
    StructField("stage", StringType(), True, {"comment": "fetch, align, snapshot or depth"}),
    StructField("feed", StringType()),
    StructField("side", StringType(), True, {"comment": "ask or bid at stage depth"}),
    StructField("reason", StringType()),
    StructField("payload", StringType(), True, {"comment": "Raw body that failed"}),
])

ALERTS_TABLE = StructType([
    StructField("fetch_id", LongType()), StructField("inst_id", StringType()),
    StructField("cycle_ts", TimestampType()), StructField("feed", StringType()),
    StructField("kind", StringType()), StructField("detail", StringType()),
])

AUDIT_TABLE = StructType([StructField("table_name", StringType()),
                          StructField("date", StringType()), StructField("n", LongType())])

TABLE_SCHEMAS = {
    "market_snapshot": MARKET_SNAPSHOT_TABLE,
    "depth_summary": DEPTH_SUMMARY_TABLE,
    "rejects": REJECTS_TABLE,
}

REQUIRED_COLUMNS = {
    "market_snapshot": ("inst_id", "cycle_ts", "ts", "data"),
    "depth_summary": ("inst_id", "cycle_ts", "ts"),
    "rejects": ("stage", "reason"),
}

BOOL = BooleanType()
