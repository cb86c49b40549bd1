"""Depth statistics of order books.

Per side: exact medians of volume and count, volume- and count-weighted mean
price, total volume, the shortest band of consecutive levels holding a fraction
of the volume (reported as prices), and the narrowest range of order-count
values covering the fraction of levels. Per book: the Shannon entropy of volume
shares over both sides pooled.

A side's levels are one nested value of (price, volume, cnt), best first, with
`volume_text` (the wire text, for exact bands) where there is one. The exchange
caps a side at 5,000 levels, so NumPy works on one side at a time, and levels are
neither unfolded nor sorted or shuffled. Levels that come as rows of their own
(book keys, `side`, `pos` counted from 0, and the fields above) are gathered first.

Shortest band without comparing all ranges: with running sums `c` (inclusive) and
`b` (exclusive) over the weights and total `T`, a range [l, r] qualifies when
b[l] <= c[r] - f*T. As `b` ascends, a binary search gives the tightest left edge
for each right edge; the smallest (r - l, l) is the band. Weights are whole
numbers, so the threshold test has no rounding, whatever the magnitude of the volumes.
"""

from __future__ import annotations

import decimal
import math
import sys
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from depthkit.functions.numbers import DOUBLE_DIGITS, WEIGHT_DIGITS
from depthkit.operators.clusters import cluster_profile

# The statistics ship to Python workers by value, so workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_FRACTION = 0.75


def check_fraction(fraction: float) -> decimal.Decimal:
    f = decimal.Decimal(str(fraction))
    if not (0 < f <= 1):
        raise ValueError(f"fraction must lie in (0, 1], got {fraction}")
    return f


def median(sorted_values: Column) -> Column:
    n = F.size(sorted_values)
    mid_hi = F.get(sorted_values, (n / 2).cast("int"))
    mid_lo = F.get(sorted_values, ((n - 1) / 2).cast("int"))
    return F.when(n > 0, (mid_lo.cast("double") + mid_hi.cast("double")) / 2)


def whole_weights(volumes: np.ndarray, texts: Sequence[str] | None) -> np.ndarray:
    """Volumes as whole numbers of one unit.

    Without `texts`, a volume stands for the shortest number that it is the double of. Volumes more than
    WEIGHT_DIGITS digits below the largest count as nothing.
    """
    if texts is None:
        for unit in (1e8, 1.0, 1e12):
            whole = np.rint(volumes * unit)
            # Up to 15 digits, no two decimal numbers share a double.
            if whole.max() <= 1e15 and whole.sum() < 2**62 and (whole / unit == volumes).all():
                return whole.astype(np.int64)
        texts = [repr(v) for v in volumes.tolist()]
    largest = float(volumes.max())
    shift = WEIGHT_DIGITS - 1 - math.floor(math.log10(largest)) if largest > 0 else 0
    with decimal.localcontext(prec=1000, rounding=decimal.ROUND_HALF_UP):
        return np.array([int(decimal.Decimal(text).scaleb(shift).to_integral_value()) if volume > 0 else 0
                         for text, volume in zip(texts, volumes.tolist())], dtype=object)


def shortest_band(weights: np.ndarray, places: np.ndarray, fraction: Fraction) -> tuple[int, int]:
    """Indexes of the first and last weight of the range that holds `fraction` of the total and spans
    the fewest `places` (ascending); of several, the first. (0, 0) if the total is 0."""
    ends = np.cumsum(weights)
    total = int(ends[-1])
    if total == 0:
        return 0, 0
    needed = math.ceil(fraction * total)
    last = np.flatnonzero(ends >= needed)
    first = np.searchsorted(ends - weights, ends[last] - needed, side="right") - 1
    best = int((places[last] - places[first]).argmin())
    return int(first[best]), int(last[best])


def _side(prices: np.ndarray, volumes: np.ndarray, counts: np.ndarray, texts: Sequence[str] | None,
          fractions: Sequence[Fraction]) -> tuple:
    def total(values: np.ndarray) -> float:
        return float(np.cumsum(values)[-1])  # adds in the order of the levels, unlike np.sum

    def mean_price(weights: np.ndarray) -> float:
        return total(prices * weights) / total(weights) if total(weights) > 0 else 0.0

    weights, places = whole_weights(volumes, texts), np.arange(len(volumes))
    bands = [shortest_band(weights, places, f) for f in fractions]
    values, levels = np.unique(counts, return_counts=True)
    fewest, most = shortest_band(levels, values, fractions[0])
    left, right = [l for l, _ in bands], [r for _, r in bands]
    return (total(volumes), mean_price(volumes), mean_price(counts.astype(np.float64)), float(np.median(volumes)),
            float(np.median(counts)), left, right, prices[left].tolist(), prices[right].tolist(),
            int(values[fewest]), int(values[most]))


_DOUBLE, _LONG = DoubleType(), LongType()
SIDE_TYPE = StructType([StructField(name, kind) for name, kind in {
    "tot_vol": _DOUBLE, "wavg_vol": _DOUBLE, "wavg_cnt": _DOUBLE, "med_vol": _DOUBLE, "med_cnt": _DOUBLE,
    "l": ArrayType(_LONG), "r": ArrayType(_LONG), "price_l": ArrayType(_DOUBLE), "price_r": ArrayType(_DOUBLE),
    "cnt_min": _LONG, "cnt_max": _LONG}.items()])


def summarised_side(levels: Column, with_text: bool, fractions: Sequence[float] = (DEFAULT_FRACTION,)) -> Column:
    """The statistics of one side (SIDE_TYPE), with a volume band for each fraction; the count band takes the first.
    Null levels have null statistics."""
    shares, nothing = [Fraction(check_fraction(f)) for f in fractions], (None,) * len(SIDE_TYPE)

    @F.pandas_udf(SIDE_TYPE)
    def summary(prices: pd.Series, volumes: pd.Series, counts: pd.Series, texts: pd.Series) -> pd.DataFrame:
        with np.errstate(all="ignore"):
            return pd.DataFrame([nothing if side[0] is None else _side(*side, shares) for side in zip(prices, volumes, counts, texts)],
                                columns=SIDE_TYPE.names, dtype=object)

    texts = F.lit(None).cast("array<string>")
    if with_text:  # of shorter numbers the double says it all
        texts = F.when(F.exists(levels["volume_text"], lambda text: F.length(text) > DOUBLE_DIGITS), levels["volume_text"])
    return summary(levels["price"], levels["volume"], levels["cnt"], texts)


@F.pandas_udf(_DOUBLE)
def entropy_bits(asks: pd.Series, bids: pd.Series) -> pd.Series:
    """Shannon entropy in bits of the volume shares p of both sides: -sum p log2 p over p > 0;
    0.0 when the total is 0. Null for null sides."""
    def entropy(volumes: np.ndarray) -> float:
        shares = volumes / max(volumes.sum(), sys.float_info.min)
        shares = shares[shares > 0]
        return float(-(shares * np.log2(shares)).sum()) + 0.0
    return pd.Series([None if sides[0] is None else entropy(np.concatenate(sides)) for sides in zip(asks, bids)], dtype=object)


def _has_text(df: DataFrame, levels: str) -> bool:
    return "volume_text" in df.schema[levels].dataType.elementType.fieldNames()


def _gathered(levels: DataFrame, side: str | None = None) -> Column:
    """The levels of a group in order; with `side`, only those of that side."""
    fields = ["pos", "price", "volume", "cnt", *[c for c in levels.columns if c == "volume_text"]]
    level = F.struct(*fields)
    return F.array_sort(F.collect_list(level if side is None else F.when(F.col("side") == side, level)))


def _volume_range(side: Column, left: Column, right: Column) -> Column:
    """A band as prices, the lower one first: those of bids descend."""
    return F.struct(F.when(side == "ask", left).otherwise(right).alias("min"),
                    F.when(side == "ask", right).otherwise(left).alias("max"))


def nested_side_statistics(sides: DataFrame, fractions: Sequence[float] = (DEFAULT_FRACTION,)) -> DataFrame:
    """One row per side and fraction of `sides`, which have a `side` and its `levels` beside their keys.

    Columns: the keys, side, tot_vol, wavg_vol, wavg_cnt, med_vol, med_cnt, fraction, band_l, band_r (positions),
    rng_vol (struct min/max prices) and rng_cnt (struct min/max count values, always for the first fraction).
    """
    keys = [c for c in sides.columns if c != "levels"]
    band = F.explode(F.arrays_zip(F.lit([float(f) for f in fractions]).alias("fraction"), F.col("s.l").alias("l"),
                                  F.col("s.r").alias("r"), F.col("s.price_l").alias("price_l"), F.col("s.price_r").alias("price_r")))
    return (sides.select(*keys, summarised_side(F.col("levels"), _has_text(sides, "levels"), fractions).alias("s"))
            .select(*keys, "s", band.alias("b"))
            .select(*keys, *[f"s.{c}" for c in ("tot_vol", "wavg_vol", "wavg_cnt", "med_vol", "med_cnt")], "b.fraction",
                    F.col("b.l").alias("band_l"), F.col("b.r").alias("band_r"),
                    _volume_range(F.col("side"), F.col("b.price_l"), F.col("b.price_r")).alias("rng_vol"),
                    F.struct(F.col("s.cnt_min").alias("min"), F.col("s.cnt_max").alias("max")).alias("rng_cnt")))


def side_statistics(levels: DataFrame, keys: Sequence[str], fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """`nested_side_statistics` of levels that are rows of their own."""
    return nested_side_statistics(levels.groupBy(*keys, "side").agg(_gathered(levels).alias("levels")), (fraction,))


def book_statistics(books: DataFrame, keys: Sequence[str], fraction: float = DEFAULT_FRACTION,
                    max_clusters: int = 0) -> DataFrame:
    """One row per book with the 15 exact statistics, plus cent_* when clustered.

    `books` have non-empty `asks_t` and `bids_t`, or null for both and then null statistics. All of a book's Python work happens in one step.
    """
    sides = {side: F.col(f"{side}s_t") for side in ("ask", "bid")}
    found = {side: summarised_side(levels, _has_text(books, f"{side}s_t"), (fraction,)) for side, levels in sides.items()}
    cents = {f"cent_{side}": cluster_profile(levels["price"], levels["volume"], levels["cnt"], max_clusters)
             for side, levels in sides.items() if max_clusters}
    entropy = entropy_bits(*[levels["volume"] for levels in sides.values()])

    def both(name: str, value) -> list[Column]:
        return [value(side).alias(f"{name}_{side}") for side in sides]

    def plain(name: str) -> list[Column]:
        return both(name, lambda side: F.col(f"{side}.{name}"))

    return (books.select(*keys, *[column.alias(side) for side, column in found.items()], entropy.alias("entropy"),
                         *[column.alias(name) for name, column in cents.items()])
            .select(*keys, *plain("med_vol"), *plain("med_cnt"), *plain("wavg_vol"), *plain("wavg_cnt"), "entropy",
                    *plain("tot_vol"),
                    *both("rng_vol", lambda side: _volume_range(F.lit(side), F.col(f"{side}.price_l")[0], F.col(f"{side}.price_r")[0])),
                    *both("rng_cnt", lambda side: F.struct(F.col(f"{side}.cnt_min").alias("min"), F.col(f"{side}.cnt_max").alias("max"))),
                    *cents))


def depth_statistics(levels: DataFrame, keys: Sequence[str], fraction: float = DEFAULT_FRACTION,
                     max_clusters: int = 0) -> DataFrame:
    """`book_statistics` of levels that are rows of their own. Books lacking either side are dropped."""
    books = levels.groupBy(*keys).agg(*[_gathered(levels, side).alias(f"{side}s_t") for side in ("ask", "bid")])
    return book_statistics(books.where((F.size("asks_t") > 0) & (F.size("bids_t") > 0)), keys, fraction, max_clusters)
