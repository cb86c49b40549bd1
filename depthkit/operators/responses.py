"""Acceptance, de-duplication and winner selection over landed responses.

A response is *accepted* when the HTTP status is 200, the body parses as a JSON
object and its `code` is "0" (quoted, or the bare number 0). Within a cycle
`(inst_id, cycle_ts)` the *winning* response of a feed is the accepted one with
the latest `fetched_at`, then the larger `fetch_id`. Exact duplicate rows share
a `fetch_id`, so they never change a winner or a distinct count.

Winner selection and cycle alignment are one hash-partitioned aggregation on
the cycle key: map-side partial aggregation keeps one candidate body per cycle
and feed before the shuffle, and everything downstream of it (snapshots, level
explosion, per-side statistics) reuses that partitioning without another
exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthkit import CYCLE_KEY, FEEDS
from depthkit.functions.json_text import whole_object
from depthkit.schemas import ENVELOPE_DDL


def is_accepted(body: str = "body", status: str = "http_status") -> Column:
    """Acceptance as one expression with a single parse of the body.

    An unparseable body yields a null `code`, so no separate parse flag is needed.
    Filters on this condition stay cheap after Catalyst inlines them into the scan.
    """
    code = whole_object(F.col(body), "code string")["code"]
    return F.coalesce((F.col(status) == 200) & (code == "0"), F.lit(False))


def with_envelope(df: DataFrame, body: str = "body") -> DataFrame:
    """Add `parsed`, `code`, `msg` and `accepted` from the response envelope."""
    return (df.withColumn("_env", whole_object(F.col(body), ENVELOPE_DDL))
            .withColumn("parsed", F.col("_env").isNotNull())
            .withColumn("code", F.when(F.col("parsed"), F.col("_env.code")))
            .withColumn("msg", F.when(F.col("parsed"), F.col("_env.msg")))
            .withColumn("accepted", F.coalesce(
                (F.col("http_status") == 200) & F.col("parsed") & (F.col("code") == "0"),
                F.lit(False)))
            .drop("_env"))


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Accepted responses, one row per distinct fetch_id."""
    return responses.where(is_accepted()).dropDuplicates(["fetch_id"])


def _winner(feed: str | None = None) -> Column:
    cand = F.struct("fetched_at", "fetch_id", "body")
    if feed is not None:
        cand = F.when(F.col("feed") == feed, cand)
    return F.max(cand)


def align_feeds(responses: DataFrame, feeds: Iterable[str] = FEEDS,
                required: Iterable[str] | None = None, every_cycle: bool = False,
                keys: Iterable[str] = CYCLE_KEY) -> DataFrame:
    """One row per cycle holding, per feed, the winning response.

    Each feed becomes a struct column `<feed>` of (fetched_at, fetch_id, body),
    null when the feed has no accepted response. Cycles lacking a winner for any
    `required` feed (default: all `feeds`) are dropped. With `every_cycle`, all
    cycles present in `responses` are kept (still one aggregation), with
    `n_responses` counting their rows. More `keys` part the responses of a cycle further.
    """
    feeds = tuple(feeds)
    required = feeds if required is None else tuple(required)
    if every_cycle:
        ok = is_accepted()
        cycles = (responses.groupBy(*keys)
                  .agg(*[F.max(F.when(ok & (F.col("feed") == f),
                                      F.struct("fetched_at", "fetch_id", "body"))).alias(f)
                         for f in feeds],
                       F.count(F.lit(1)).alias("n_responses")))
    else:
        cycles = (responses.where(F.col("feed").isin(*feeds) & is_accepted())
                  .groupBy(*keys)
                  .agg(*[_winner(f).alias(f) for f in feeds]))
    for f in required:
        cycles = cycles.where(F.col(f).isNotNull())
    return cycles


def winning_responses(responses: DataFrame, feed: str) -> DataFrame:
    """One row per cycle with an accepted `feed` response: fetch_id, fetched_at, body."""
    return (align_feeds(responses, (feed,))
            .select(*CYCLE_KEY, F.col(f"{feed}.fetch_id").alias("fetch_id"),
                    F.col(f"{feed}.fetched_at").alias("fetched_at"),
                    F.col(f"{feed}.body").alias("body")))


def current_responses(responses: DataFrame) -> DataFrame:
    """One row per (cycle, feed): the winner if any response was accepted, else the
    latest attempt, with the number of distinct attempts."""
    env = responses.withColumn("accepted", is_accepted())
    order = F.struct("fetched_at", "fetch_id")
    return (env.groupBy(*CYCLE_KEY, "feed")
            .agg(F.max(F.when(F.col("accepted"), order)).alias("win"),
                 F.max(order).alias("last"),
                 F.count_distinct("fetch_id").alias("n_attempts"))
            .select(*CYCLE_KEY, "feed",
                    F.coalesce(F.col("win.fetch_id"), F.col("last.fetch_id")).alias("fetch_id"),
                    F.col("win").isNotNull().alias("accepted"),
                    "n_attempts"))


def aligned_ids(cycles: DataFrame, feeds: Iterable[str] = FEEDS) -> DataFrame:
    """Cycle key plus the winning fetch_id of each feed as `<feed>_id`."""
    return cycles.select(*CYCLE_KEY, *[F.col(f"{f}.fetch_id").alias(f"{f}_id") for f in feeds])
