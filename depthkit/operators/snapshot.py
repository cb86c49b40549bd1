"""Market snapshots: the top of book, the latest candle and the ticker of a cycle.

Every wire value is read as text and converted with the JSON-number rules of
`depthkit.functions.numbers`. A snapshot is all or nothing: one value that is
missing or does not convert drops the whole cycle, and the failing feeds are
reported with a reason so the cycle can be quarantined instead of lost. A ticker
time outside the years 1 to 9999 has no date, so it does not convert either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthkit import CYCLE_KEY
from depthkit.functions.clock import in_calendar, utc_date, utc_time
from depthkit.functions.numbers import json_double, json_long
from depthkit.schemas import (BOOK_DDL, CANDLE_DDL, CANDLE_NUMBERS, SNAPSHOT_DATA_COLUMNS,
                              TICKER_DDL, TICKER_NUMBERS, TICKER_TEXT)

TOP_DEPTH = 25


def head(body: Column, ddl: str) -> Column:
    """First element of the body's `data` array, null when absent."""
    return F.get(F.from_json(body, ddl)["data"], 0)


def top_book(body: Column) -> Column:
    return head(body, BOOK_DDL)


def typed_top_side(side: Column, depth: int = TOP_DEPTH) -> Column:
    """The first `depth` levels as (price, quantity, num_orders); element 2 is unused."""
    return F.transform(F.slice(side, 1, depth), lambda x: F.struct(
        json_double(F.get(x, 0)).alias("price"),
        json_double(F.get(x, 1)).alias("quantity"),
        json_long(F.get(x, 3)).alias("num_orders")))


def _levels_ok(typed_side: Column) -> Column:
    return F.forall(typed_side, lambda x: x["price"].isNotNull() & x["quantity"].isNotNull()
                    & x["num_orders"].isNotNull())


def candle_fields(body: Column) -> dict[str, Column]:
    c = head(body, CANDLE_DDL)
    out = {"_candle": c, "candle_ts": json_long(F.get(c, 0))}
    for i, name in enumerate(CANDLE_NUMBERS, start=1):
        out[name] = json_double(F.get(c, i))
    out["confirm"] = F.get(c, 8)
    return out


def ticker_fields(body: Column) -> dict[str, Column]:
    t = head(body, TICKER_DDL)
    out = {"_ticker": t, "ts": json_long(t["ts"])}
    for name in TICKER_TEXT:
        out[name] = t[name]
    for name in TICKER_NUMBERS:
        out[name] = json_double(t[name])
    return out


def snapshot_records(cycles: DataFrame, depth: int = TOP_DEPTH) -> DataFrame:
    """Decode the three snapshot feeds of aligned cycles.

    Adds the snapshot columns plus validity flags `order_book_ok`,
    `candlestick_ok`, `ticker_ok` and reason texts `order_book_reason`, ...
    """
    ob = top_book(F.col("order_book.body"))
    df = cycles.withColumn("_ob", ob)
    df = df.withColumns({"bids": typed_top_side(F.col("_ob.bids"), depth),
                         "asks": typed_top_side(F.col("_ob.asks"), depth)})
    df = df.withColumns(candle_fields(F.col("candlestick.body")))
    df = df.withColumns(ticker_fields(F.col("ticker.body")))

    ob_reason = (F.when(F.col("_ob").isNull(), "order_book has no data[0]")
                 .when(F.col("bids").isNull() | F.col("asks").isNull(), "order_book side missing")
                 .when(~(_levels_ok(F.col("bids")) & _levels_ok(F.col("asks"))),
                       "order_book level does not convert"))
    candle_bad = F.col("confirm").isNull()
    for name in CANDLE_NUMBERS:
        candle_bad = candle_bad | F.col(name).isNull()
    candle_reason = (F.when(F.col("_candle").isNull(), "candlestick has no data[0]")
                     .when(candle_bad, "candlestick value missing or does not convert"))
    ticker_bad = in_calendar("ts").isNull()
    for name in TICKER_TEXT + TICKER_NUMBERS:
        ticker_bad = ticker_bad | F.col(name).isNull()
    ticker_reason = (F.when(F.col("_ticker").isNull(), "ticker has no data[0]")
                     .when(ticker_bad, "ticker value missing or does not convert"))
    return (df.withColumns({"order_book_reason": ob_reason, "candlestick_reason": candle_reason,
                            "ticker_reason": ticker_reason})
            .withColumns({"order_book_ok": F.col("order_book_reason").isNull(),
                          "candlestick_ok": F.col("candlestick_reason").isNull(),
                          "ticker_ok": F.col("ticker_reason").isNull()})
            .drop("_ob", "_candle", "_ticker"))


def snapshot_ok() -> Column:
    return F.col("order_book_ok") & F.col("candlestick_ok") & F.col("ticker_ok")


def snapshot_columns() -> list[Column]:
    """Flat market-snapshot columns: key, ts, UTC date/time, then the record fields."""
    return ([F.col(c) for c in CYCLE_KEY]
            + [F.col("ts"), utc_date("ts").alias("date"), utc_time("ts").alias("time")]
            + [F.col(c) for c in SNAPSHOT_DATA_COLUMNS])


def market_snapshots(cycles: DataFrame, depth: int = TOP_DEPTH) -> DataFrame:
    """One flat snapshot row per aligned cycle whose three snapshot feeds convert."""
    return snapshot_records(cycles, depth).where(snapshot_ok()).select(*snapshot_columns())


def nest_snapshot(flat: DataFrame, *keep: str) -> DataFrame:
    """Flat snapshot rows -> table form with the record fields nested in `data`, and the columns in `keep`."""
    return flat.select(*CYCLE_KEY, "ts", "date", "time",
                       F.struct(*SNAPSHOT_DATA_COLUMNS).alias("data"), *keep)


def flatten_snapshot(table: DataFrame) -> DataFrame:
    """Table form -> flat snapshot rows."""
    return table.select(*CYCLE_KEY, "ts", "date", "time",
                        *[F.col(f"data.{c}").alias(c) for c in SNAPSHOT_DATA_COLUMNS])
