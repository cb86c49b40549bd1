"""Shared building blocks of the jobs: aligned cycles, snapshots, valid deep books."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthkit import CYCLE_KEY, FEEDS, schemas
from depthkit.functions.clock import utc_date, utc_time
from depthkit.operators import books, clusters, snapshot, statistics
from depthkit.operators.responses import align_feeds, winning_responses

BOOK_KEY = (*CYCLE_KEY, "ts")


def snapshot_cycles(responses: DataFrame, required=FEEDS) -> DataFrame:
    """Aligned cycles with decoded snapshot fields and validity flags."""
    return snapshot.snapshot_records(align_feeds(responses, FEEDS, required))


def snapshots_from(cycles: DataFrame, *keep: str) -> DataFrame:
    """Flat snapshots of the decoded cycles that gave one, with the columns in `keep`."""
    return cycles.where(snapshot.snapshot_ok()).select(*snapshot.snapshot_columns(), *keep)


def summarised_book(strict: bool = False) -> Column:
    """Whether a decoded cycle gave a snapshot and has a valid deep book."""
    return snapshot.snapshot_ok() & F.col("strict" if strict else "lenient")


def deep_books(responses: DataFrame) -> DataFrame:
    """The winning books_full response of every cycle, decoded and checked.

    Only books_full rows are read (the feed filter reaches the Parquet scan).
    """
    win = winning_responses(responses, "books_full").withColumnRenamed("body", "book_body")
    return books.with_book_checks(win, "book_body")


def valid_book_levels(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Long-form levels of every valid deep book: K, side, pos, price, volume, cnt."""
    return books.explode_levels(deep_books(responses), CYCLE_KEY, F.col("strict" if strict else "lenient"))


def book_sides(responses: DataFrame) -> DataFrame:
    """A row for each side of each valid deep book, with its typed `levels` in order."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}s_t").alias("levels")) for side in books.SIDES])
    return (deep_books(responses)
            .select(*CYCLE_KEY, F.inline_outer(F.when(F.col("lenient"), sides))).where("side is not null"))


def summarise(books_df: DataFrame, keys, clustered: bool, fraction: float,
              stamp: bool = True, keep: Column | None = None) -> DataFrame:
    """Depth statistics of the checked books that meet `keep` (by default all; they must be valid).

    A book of a cycle is stamped with the ticker's `ts`; its own time is `book_ts`.
    """
    max_k = clusters.MAX_CLUSTERS if clustered else 0
    valid = books_df if keep is None else books.valid_books(books_df, keys, keep)
    out = statistics.book_statistics(valid, keys, fraction, max_clusters=max_k)
    if stamp:
        out = out.select(*CYCLE_KEY, "ts", utc_date("ts").alias("date"),
                         utc_time("ts").alias("time"),
                         *[c for c in out.columns if c not in BOOK_KEY])
    return out


def summaries_from(cycles: DataFrame) -> DataFrame:
    """Depth summaries of the cycles that have one, from rows that hold their statistics."""
    statistics_held = [c for c in schemas.STAT_COLUMNS + schemas.CLUSTER_COLUMNS if c in cycles.columns]
    return cycles.where("depth").select(*BOOK_KEY, utc_date("ts").alias("date"), utc_time("ts").alias("time"), *statistics_held)


def depth_summaries(cycles: DataFrame, clustered: bool = True, strict: bool = False,
                    fraction: float = statistics.DEFAULT_FRACTION) -> DataFrame:
    """Depth summary rows of snapshot cycles whose deep book is valid."""
    return summarise(books.with_book_checks(cycles), BOOK_KEY, clustered, fraction, keep=summarised_book(strict))


def depth_only(responses: DataFrame, clustered: bool = True,
               fraction: float = statistics.DEFAULT_FRACTION) -> DataFrame:
    """Summaries of every valid deep book on its own, stamped with the book's ts."""
    checked = deep_books(responses).withColumn("ts", F.col("book_ts"))
    return summarise(checked, BOOK_KEY, clustered, fraction, keep=F.col("lenient") & F.col("ts").isNotNull())
