"""Deep-book jobs: per-side statistics, bands, histograms, clusters and summaries.

"Valid deep book" throughout: the winning books_full response of a cycle whose
data[0] has non-empty asks and bids and only valid levels (see
`depthkit.operators.books`). The books stay nested, one row per cycle, and per-side
work happens inside that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthkit import CYCLE_KEY
from depthkit.operators import books, clusters, series, statistics
from depthkit.plans.core import (BOOK_KEY, book_sides, deep_books, depth_only, depth_summaries,
                                 snapshot_cycles, summarise, summarised_book, valid_book_levels)
from depthkit.plans.snapshots import ingest_market_snapshots
from depthkit.session import kept
from depthkit.sources.tables import responses

SIDE_KEY = (*CYCLE_KEY, "side")
DENSE_COUNTS = 1_000_000
SWEEP_FRACTIONS = (0.5, 0.75, 0.9, 1.0)


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_book_levels(responses(spark, data_dir))


def _side_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.nested_side_statistics(book_sides(responses(spark, data_dir)))


def depth_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every level of every winning deep book, typed, with a per-level validity flag."""
    return books.typed_level_rows(deep_books(responses(spark, data_dir)), CYCLE_KEY)


def two_sided_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning deep books with at least one level on each side, with their depths."""
    return (deep_books(responses(spark, data_dir))
            .where((F.col("n_ask") > 0) & (F.col("n_bid") > 0))
            .select(*CYCLE_KEY, F.col("n_ask").cast("bigint").alias("n_ask"),
                    F.col("n_bid").cast("bigint").alias("n_bid")))


def strict_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lenient and the strict (exactly three elements per level) deep-book checks."""
    return (deep_books(responses(spark, data_dir)).where(F.col("book").isNotNull())
            .select(*CYCLE_KEY, "lenient", "strict"))


def both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ask and bid levels of each valid deep book pooled into one bag."""
    return _levels(spark, data_dir).select(*SIDE_KEY, "pos", "volume")


def median_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_stats(spark, data_dir).select(*SIDE_KEY, "med_vol")


def median_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_stats(spark, data_dir).select(*SIDE_KEY, "med_cnt")


def volume_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_stats(spark, data_dir).select(*SIDE_KEY, "wavg_vol")


def count_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_stats(spark, data_dir).select(*SIDE_KEY, "wavg_cnt")


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side_stats(spark, data_dir).select(*SIDE_KEY, "tot_vol")


def volume_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy in bits of volume shares over both sides of each valid deep book."""
    valid = books.valid_books(deep_books(responses(spark, data_dir)), CYCLE_KEY, F.col("lenient"))
    entropy = statistics.entropy_bits(F.col("asks_t")["volume"], F.col("bids_t")["volume"])
    return valid.select(*CYCLE_KEY, entropy.alias("entropy"))


def order_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of levels per order count that occurs, per side of each valid deep book."""
    return (_levels(spark, data_dir).groupBy(*SIDE_KEY, "cnt")
            .agg(F.count(F.lit(1)).alias("n_levels")))


def dense_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-count histogram with every count from 0 to the side's maximum.

    Above DENSE_COUNTS there are rows for the counts that occur only: one absurd count must not
    unfold into billions of empty bins.
    """
    sparse = order_count_histogram(spark, data_dir)
    per_side = (sparse.groupBy(*SIDE_KEY)
                .agg(F.map_from_entries(F.collect_list(F.struct("cnt", "n_levels"))).alias("h"),
                     F.max("cnt").alias("top")))
    counts = F.concat(F.sequence(F.lit(0).cast("bigint"), F.least("top", F.lit(DENSE_COUNTS).cast("bigint"))),
                      F.filter(F.map_keys("h"), lambda cnt: cnt > DENSE_COUNTS))
    return (per_side.select(*SIDE_KEY, "h", F.explode(counts).alias("cnt"))
            .select(*SIDE_KEY, "cnt",
                    F.coalesce(F.try_element_at(F.col("h"), F.col("cnt")), F.lit(0))
                    .cast("bigint").alias("n_levels")))


def shortest_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest run of consecutive levels holding 75% of a side's volume, as positions."""
    return _side_stats(spark, data_dir).select(*SIDE_KEY, F.col("band_l").alias("l"),
                                          F.col("band_r").alias("r"))


def volume_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 75% volume band of each side as prices (bids swapped so min <= max)."""
    return _side_stats(spark, data_dir).select(*SIDE_KEY, F.col("rng_vol.min").alias("min"),
                                          F.col("rng_vol.max").alias("max"))


def count_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest range of order-count values covering 75% of a side's levels."""
    return _side_stats(spark, data_dir).select(*SIDE_KEY, F.col("rng_cnt.min").alias("min"),
                                          F.col("rng_cnt.max").alias("max"))


def band_fraction_sweep(spark: SparkSession, data_dir: str,
                        fractions=SWEEP_FRACTIONS) -> DataFrame:
    """Volume price bands at several coverage fractions, all in one pass over the levels."""
    sides = statistics.nested_side_statistics(book_sides(responses(spark, data_dir)), fractions)
    return sides.select(*SIDE_KEY, "fraction", F.col("rng_vol.min").alias("min"), F.col("rng_vol.max").alias("max"))


def price_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means label of every level of each side of each valid deep book.

    With a plain `posexplode` Spark would test the labels for emptiness first, and fit each side twice.
    """
    levels = F.col("levels")
    labels = clusters.cluster_labels(levels["price"], levels["volume"])
    return (book_sides(responses(spark, data_dir)).select(*SIDE_KEY, labels.alias("labels"))
            .select(*SIDE_KEY, F.posexplode_outer("labels").alias("pos", "cluster")).where("pos is not null")
            .withColumn("pos", F.col("pos").cast("bigint")))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre price, summed volume and summed orders of each price cluster of a side."""
    sides, lv = book_sides(responses(spark, data_dir)), F.col("levels")
    cent = clusters.cluster_profile(lv["price"], lv["volume"], lv["cnt"])
    return (sides.select(*SIDE_KEY, cent.alias("cent"))
            .select(*SIDE_KEY,
                    F.size("cent").cast("bigint").alias("n_clusters"),
                    F.aggregate(F.col("cent"), F.lit(0.0), lambda a, c: a + c["vol"])
                    .alias("vol_total"),
                    F.aggregate(F.col("cent"), F.lit(0.0), lambda a, c: a + c["cnt"])
                    .alias("cnt_total"),
                    "cent"))


def approx_depth_medians(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate medians of level volume and count per side (rank error <= 1/accuracy)."""
    return (_levels(spark, data_dir).groupBy(*SIDE_KEY)
            .agg(F.percentile_approx("volume", 0.5, accuracy).alias("med_vol"),
                 F.percentile_approx(F.col("cnt").cast("double"), 0.5, accuracy)
                 .alias("med_cnt")))


def approx_level_volume_quantiles(spark: SparkSession, data_dir: str,
                                  quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of level volume per instrument and side over all its books.

    Mergeable sketches aggregate map-side, so an instrument holding a large share
    of all levels only ships one sketch per task through the shuffle.
    """
    agg = (_levels(spark, data_dir).groupBy("inst_id", "side")
           .agg(F.percentile_approx("volume", list(quantiles), accuracy).alias("v"),
                F.count(F.lit(1)).alias("n_levels")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (agg.select("inst_id", "side", "n_levels", "v", F.posexplode(qs).alias("i", "q"))
            .select("inst_id", "side", "q", F.get(F.col("v"), F.col("i")).alias("value"),
                    "n_levels"))


def ingest_depth_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth summaries, with clusters, of snapshot cycles whose deep book is valid."""
    return depth_summaries(snapshot_cycles(responses(spark, data_dir)), clustered=True)


def depth_summary_no_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact part of the depth summary: every statistic except the clusters."""
    return depth_summaries(snapshot_cycles(responses(spark, data_dir)), clustered=False)


def strict_depth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth summaries counting only books whose levels have exactly three elements."""
    return depth_summaries(snapshot_cycles(responses(spark, data_dir)), clustered=False,
                           strict=True)


def depth_only_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of every valid deep book on its own, stamped with the book's ts."""
    return depth_only(responses(spark, data_dir), clustered=True)


def top_book_depth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depth statistics computed on each snapshot's 25-level top book."""
    snaps = ingest_market_snapshots(spark, data_dir)

    def typed(side: str):
        return F.transform(F.col(f"{side}s"), lambda x: F.struct(
            x["price"].alias("price"), x["quantity"].alias("volume"),
            x["num_orders"].alias("cnt")))
    ok = F.lit(True)
    for side in ("ask", "bid"):
        ok = ok & (F.size(F.col(f"{side}s")) > 0) & F.forall(
            F.col(f"{side}s"), lambda x: (x["quantity"] >= 0) & (x["num_orders"] >= 0))
    top = snaps.where(ok).select(*BOOK_KEY, typed("ask").alias("asks_t"),
                                 typed("bid").alias("bids_t"))
    return summarise(top, BOOK_KEY, clustered=False, fraction=statistics.DEFAULT_FRACTION)


def snapshot_depth_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker prices next to depth statistics, one row per cycle with both.

    Both come from the same aligned cycle row, so the ticker fields ride along
    as book keys instead of being joined back.
    """
    keys = (*BOOK_KEY, "last", "bidPx", "askPx")
    checked = books.with_book_checks(snapshot_cycles(responses(spark, data_dir)))
    out = summarise(checked, keys, clustered=False, fraction=statistics.DEFAULT_FRACTION,
                    stamp=False, keep=summarised_book())
    return out.select(*BOOK_KEY, "last", "bidPx", "askPx", "wavg_vol_ask", "wavg_vol_bid",
                      "tot_vol_ask", "tot_vol_bid", "entropy")


def level_table_slice(levels: DataFrame, keys, fraction: float = statistics.DEFAULT_FRACTION
                      ) -> DataFrame:
    """Per book side of a long-form level table: volume-weighted price, total volume
    and the `fraction` volume band as prices."""
    sides = statistics.side_statistics(levels, keys, fraction)
    return sides.select(*keys, "side", "wavg_vol", "tot_vol", F.col("rng_vol.min").alias("rng_min"),
                        F.col("rng_vol.max").alias("rng_max"))


def level_table_summary(levels: DataFrame, keys, fraction: float = statistics.DEFAULT_FRACTION
                        ) -> DataFrame:
    """The 15 exact depth statistics of every book of a long-form level table."""
    return statistics.depth_statistics(levels, keys, fraction)


def nested_book_summary(book_rows: DataFrame, keys, fraction: float = statistics.DEFAULT_FRACTION
                        ) -> DataFrame:
    """The 15 exact depth statistics of books given as rows with typed `asks_t`/`bids_t`
    arrays of (price, volume, cnt)."""
    return summarise(book_rows, keys, clustered=False, fraction=fraction, stamp=False)


DRIFT_COLUMNS = ("wavg_vol_ask", "wavg_vol_bid", "tot_vol_ask", "tot_vol_bid")


def depth_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument, the change of each side's volume-weighted price and total
    volume from the instrument's previous depth summary, to spot a thinning book.

    The first summary of an instrument has no previous one; its changes are null.
    The summaries are computed once, since the search for previous ones reads them twice.
    """
    summaries = kept(depth_summary_no_clusters(spark, data_dir).select(
        "inst_id", "cycle_ts", *DRIFT_COLUMNS))
    paired = series.with_previous(summaries, ["inst_id"], "cycle_ts", DRIFT_COLUMNS)
    return paired.select("inst_id", "cycle_ts", "prev_cycle_ts", *DRIFT_COLUMNS,
                         *[(F.col(c) - F.col(f"prev_{c}")).alias(f"d_{c}") for c in DRIFT_COLUMNS])
