"""Per-key time series steps that do not put a whole key into one task.

A window partitioned by the key alone would hold every row of an instrument's
history in one task, and one instrument may carry a large share of all rows.
The previous row is therefore found in two levels: within (key, day) by a
window, and for the first row of each day from the last row of the key's
previous day that has rows, through a per-day table of one row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: Sequence[str], ts: str, cols: Sequence[str]) -> DataFrame:
    """Add `prev_<ts>` and `prev_<c>` for every c in `cols`: the values of the row just
    before each row in `ts` order within `key` (null for a key's first row).

    `ts` must be a timestamp that is unique within `key`.
    """
    key = list(key)
    day = "_day"
    vals = F.struct(F.col(ts).alias(ts), *[F.col(c).alias(c) for c in cols])
    rows = (df.withColumn(day, F.to_date(ts))
            .withColumn("_in_day", F.lag(vals).over(Window.partitionBy(*key, day).orderBy(ts))))
    day_last = rows.groupBy(*key, day).agg(F.max_by(vals, F.col(ts)).alias("_last"))
    bridge = day_last.select(*key, day, F.lag("_last").over(
        Window.partitionBy(*key).orderBy(day)).alias("_bridge"))
    prev = F.coalesce(F.col("_in_day"), F.col("_bridge"))
    return (rows.join(bridge, [*key, day], "inner")
            .select(*df.columns, *[prev[c].alias(f"prev_{c}") for c in (ts, *cols)]))


def numbered(df: DataFrame, key: Sequence[str], ts: str) -> DataFrame:
    """Add `number`: the place of each row in `ts` order within `key`, from 1.

    Rows are numbered within days, and each day starts from the count of the days before it.
    `df` is read twice.
    """
    key = list(key)
    rows = df.withColumn("_day", F.to_date(ts))
    before = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(*key, "_day").agg(F.count(F.lit(1)).alias("_n"))
            .select(*key, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier")))
    in_day = F.row_number().over(Window.partitionBy(*key, "_day").orderBy(ts))
    return (rows.withColumn("_in_day", in_day).join(days, [*key, "_day"])
            .select(*df.columns, (F.col("_earlier") + F.col("_in_day")).alias("number")))
