"""Deep order books: decode, validate and turn into long-form levels.

A deep-book level is `[price, volume, count, ...]`. A book is *valid* when both
sides are non-empty and every level has at least three elements with a finite
non-negative price and volume and a non-negative integer-literal count. The
*strict* check also requires exactly three elements per level.

Numbers are read from the nested arrays by Arrow, many books at once, and validation
runs on each book row (no shuffle); only valid books are exploded into one row per level, carrying the side, the 0-based
position in the given order (best first) and the volume text, from which the
exact band weights are taken.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from depthkit.functions.numbers import JSON_INTEGER, JSON_NUMBER, json_long
from depthkit.schemas import BOOK_DDL

# The decoding ships to Python workers by value, so workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIDES = ("ask", "bid")


def deep_book(body: Column) -> Column:
    """data[0] of a deep-book body: struct(ts, asks, bids) with text leaves."""
    return F.get(F.from_json(body, BOOK_DDL)["data"], 0)


def _matching(texts: pa.Array, pattern: str) -> pa.Array:
    return pc.if_else(pc.match_substring_regex(texts, pattern), texts, pa.scalar(None, pa.string()))


def _doubles(texts: pa.Array) -> pa.Array:
    """As `json_double`."""
    texts = _matching(texts, JSON_NUMBER)
    try:
        numbers = texts.cast(pa.float64())
    except pa.ArrowInvalid:  # one is too large or too small for a double
        numbers = pa.array([None if text is None else float(text) for text in texts.to_pylist()], pa.float64())
    return pc.if_else(pc.is_finite(numbers), numbers, pa.scalar(None, pa.float64()))


def _longs(texts: pa.Array) -> pa.Array:
    """As `json_long`."""
    texts = _matching(texts, JSON_INTEGER)
    try:
        return texts.cast(pa.int64())
    except pa.ArrowInvalid:  # one has more than 64 bits
        numbers = [None if text is None or len(text) > 20 else int(text) for text in texts.to_pylist()]
        return pa.array([n if n is not None and -2**63 <= n < 2**63 else None for n in numbers], pa.int64())


@F.arrow_udf(ArrayType(StructType([
    StructField("price", DoubleType()), StructField("volume", DoubleType()), StructField("cnt", LongType()),
    StructField("volume_text", StringType()), StructField("width", IntegerType())])))
def typed_side(sides: pa.Array) -> pa.Array:
    """The levels of a side with their numbers, all levels of a batch at once."""
    levels = sides.flatten()
    texts, widths = levels.flatten(), levels.value_lengths()
    sizes = widths.fill_null(0).to_numpy()
    starts = np.cumsum(sizes) - sizes

    def element(i: int) -> pa.Array:
        return texts.take(pa.array(starts + i, pa.int64(), mask=sizes <= i))

    volumes = element(1)
    typed = pa.StructArray.from_arrays([_doubles(element(0)), _doubles(volumes), _longs(element(2)), volumes, widths.cast(pa.int32())],
                                       ["price", "volume", "cnt", "volume_text", "width"])
    ends = np.cumsum(sides.value_lengths().fill_null(0).to_numpy())
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), typed, mask=sides.is_null())


def level_ok(x: Column) -> Column:
    return (F.coalesce(x["width"] >= 3, F.lit(False))
            & F.coalesce(x["price"] >= 0, F.lit(False))
            & F.coalesce(x["volume"] >= 0, F.lit(False))
            & F.coalesce(x["cnt"] >= 0, F.lit(False)))


def with_book_checks(df: DataFrame, body: str = "books_full.body") -> DataFrame:
    """Decode a deep-book body column into typed sides and validity flags.

    Adds `book` (raw data[0]), `book_ts`, `asks_t`, `bids_t` (typed levels),
    `n_ask`, `n_bid`, `ask_ok`, `bid_ok`, `lenient`, `strict` and `book_reason`.
    """
    df = df.withColumn("book", deep_book(F.col(body)))
    df = df.withColumns({"book_ts": json_long(F.col("book.ts")),
                         "asks_t": typed_side(F.col("book.asks")),
                         "bids_t": typed_side(F.col("book.bids"))})
    checks = {}
    for side in SIDES:
        t = F.col(f"{side}s_t")
        checks[f"n_{side}"] = F.size(t)
        checks[f"{side}_nonempty"] = F.coalesce(F.size(t) > 0, F.lit(False))
        checks[f"{side}_levels_ok"] = F.coalesce(F.forall(t, level_ok), F.lit(False))
        checks[f"{side}_exact3"] = F.coalesce(F.forall(t, lambda x: x["width"] == 3), F.lit(False))
    df = df.withColumns(checks)
    df = df.withColumns({
        f"{s}_ok": F.col(f"{s}_nonempty") & F.col(f"{s}_levels_ok") for s in SIDES})
    df = df.withColumn("lenient", F.col("ask_ok") & F.col("bid_ok"))
    df = df.withColumn("strict", F.col("lenient") & F.col("ask_exact3") & F.col("bid_exact3"))
    return df.drop(*[f"{s}_{c}" for s in SIDES for c in ("nonempty", "levels_ok")])


def side_reason(side: str) -> Column:
    """Why one side of a decoded book is rejected, or null."""
    t = F.col(f"{side}s_t")
    return (F.when(F.col("book").isNull(), "books_full has no data[0]")
            .when(t.isNull(), f"{side}s missing")
            .when(F.size(t) == 0, f"{side}s empty")
            .when(~F.forall(t, level_ok), f"{side}s have an invalid level"))


def valid_books(books: DataFrame, keys: Sequence[str], keep: Column) -> DataFrame:
    """The keys and typed sides of the decoded books that meet `keep`.

    A plain filter would be moved below the decoding and decode every book again; here a
    rejected book simply has no list to unfold.
    """
    return (books.select(*keys, F.inline_outer(F.when(keep, F.array(F.struct("asks_t", "bids_t")))))
            .where(F.col("asks_t").isNotNull()))


def explode_levels(books: DataFrame, keys: Sequence[str], keep: Column | None = None) -> DataFrame:
    """One row per level of both typed sides: keys, side, pos, price, volume, cnt,
    volume_text.

    With `keep`, only books that meet it have levels. A filter in front would be moved
    below the decoding and decode every book again; here a rejected book simply has no
    list to unfold. The rows keep the books' hash partitioning, so per-side aggregations
    and windows that follow need no exchange.
    """
    has_text = "volume_text" in books.schema["asks_t"].dataType.elementType.fieldNames()

    def tag(side: str) -> Column:
        def level(x, i):
            fields = [F.lit(side).alias("side"), i.cast("bigint").alias("pos"),
                      x["price"].alias("price"), x["volume"].alias("volume"),
                      x["cnt"].alias("cnt")]
            if has_text:
                fields.append(x["volume_text"].alias("volume_text"))
            return F.struct(*fields)
        return F.transform(F.col(f"{side}s_t"), level)
    levels = F.concat(tag("ask"), tag("bid"))
    return (books.select(*keys, F.inline_outer(levels if keep is None else F.when(keep, levels)))
            .where(F.col("side").isNotNull()))


def typed_level_rows(books: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All levels of decoded books (valid or not) with a per-level `valid` flag."""
    def tag(side: str) -> Column:
        return F.transform(F.col(f"{side}s_t"), lambda x, i: F.struct(
            F.lit(side).alias("side"), i.cast("bigint").alias("pos"),
            x["price"].alias("price"), x["volume"].alias("volume"), x["cnt"].alias("cnt"),
            F.coalesce((x["price"] >= 0) & (x["volume"] >= 0) & (x["cnt"] >= 0),
                       F.lit(False)).alias("valid")))
    both = F.concat(F.coalesce(tag("ask"), F.array()), F.coalesce(tag("bid"), F.array()))
    return books.select(*keys, F.inline(both))
