"""Watermarked feed alignment and stream de-duplication with built-in state.

`watermarked_snapshots`: feeds of a cycle that land separately are aligned with
a streaming aggregation by cycle. A row is on time when it lands within the
lateness bound of its cycle start; later rows are ignored (and reported by
`late_rows`). The watermark on `cycle_ts` trails the newest cycle by the same
bound, so the state kept per cycle is dropped once no on-time row can still
arrive, and a cycle is emitted exactly once, complete or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthkit import CYCLE_KEY, FEEDS
from depthkit.operators import snapshot
from depthkit.operators.responses import is_accepted


def _on_time(lateness: str) -> F.Column:
    return F.col("landed_at") <= F.col("cycle_ts") + F.expr(f"INTERVAL {lateness}")


def aligned_cycles(stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Streaming cycles (append mode) whose four feeds have on-time winners."""
    on_time = (stream.withWatermark("cycle_ts", lateness)
               .where(_on_time(lateness) & F.col("feed").isin(*FEEDS) & is_accepted()))
    cycles = on_time.groupBy(*CYCLE_KEY).agg(*[
        F.max(F.when(F.col("feed") == f, F.struct("fetched_at", "fetch_id", "body"))).alias(f)
        for f in FEEDS])
    for f in FEEDS:
        cycles = cycles.where(F.col(f).isNotNull())
    return cycles


def watermarked_snapshots(stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Market snapshots of cycles aligned within the lateness bound (append mode)."""
    return (snapshot.snapshot_records(aligned_cycles(stream, lateness))
            .where(snapshot.snapshot_ok()).select(*snapshot.snapshot_columns()))


def late_rows(stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Responses that landed after the lateness bound of their cycle."""
    return stream.where(~_on_time(lateness)).select("fetch_id", *CYCLE_KEY, "feed", "landed_at")


def deduplicated(stream: DataFrame, horizon: str = "1 day") -> DataFrame:
    """Each fetch once: copies of a fetch share every column, including `landed_at`,
    so de-duplication state only needs to live for `horizon` of landing time."""
    return stream.withWatermark("landed_at", horizon).dropDuplicatesWithinWatermark(["fetch_id"])
