"""Collection quality: rejects, alert events, per-cycle outcomes and daily counts.

All reports over one landed table derive from a single aggregation of the
responses by cycle (`align_feeds(every_cycle=True)`), so they cost one shuffle
of the responses, plus a small one for per-fetch de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthkit import CYCLE_KEY, FEEDS, schemas
from depthkit.functions.clock import utc_date
from depthkit.operators import books, snapshot
from depthkit.operators.responses import align_feeds, is_accepted, with_envelope
from depthkit.operators.series import numbered, with_previous
from depthkit.operators.statistics import DEFAULT_FRACTION
from depthkit.plans.core import snapshot_cycles, snapshots_from, summarise
from depthkit.plans.depth import ingest_depth_summaries
from depthkit.plans.snapshots import ingest_market_snapshots
from depthkit.session import kept
from depthkit.sources.tables import responses

SNAPSHOT_FEEDS = ("order_book", "candlestick", "ticker")


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _fetch_failure(df: DataFrame) -> DataFrame:
    """Classify each fetch: kind transport/http/malformed/api with a detail, or null."""
    kind = (F.when(F.col("http_status").isNull(), "transport")
            .when(F.col("http_status") != 200, "http")
            .when(~F.col("parsed"), "malformed")
            .when(F.coalesce(F.col("code"), F.lit("")) != "0", "api"))
    detail = (F.when(kind == "transport", F.col("error"))
              .when(kind == "http", F.col("http_status").cast("string"))
              .when(kind == "api", F.coalesce(F.col("msg"), F.lit("Unknown error"))))
    return with_envelope(df).withColumn("kind", kind).withColumn("detail", detail)


def classified_cycles(resp: DataFrame) -> DataFrame:
    """Every cycle in `resp`: winners, decoded snapshot flags and deep-book checks."""
    return classify(align_feeds(resp, FEEDS, required=(), every_cycle=True))


def classify(cycles: DataFrame) -> DataFrame:
    """Aligned cycles with decoded snapshot flags and deep-book checks."""
    complete = F.lit(True)
    for f in FEEDS:
        complete = complete & F.col(f).isNotNull()
    cycles = cycles.withColumn("complete", complete)
    decoded = snapshot.snapshot_records(cycles)
    decoded = decoded.withColumn("snapshot", F.col("complete") & snapshot.snapshot_ok())
    checked = books.with_book_checks(decoded)
    return checked.withColumn("depth", F.col("snapshot") & F.col("lenient"))


def _reject(stage: str, feed: Column, side: Column, reason: Column, payload: Column) -> list:
    return [*[F.col(k) for k in CYCLE_KEY], F.lit(stage).alias("stage"), feed.alias("feed"),
            side.alias("side"), reason.alias("reason"), payload.alias("payload")]


def _entry(stage: str, feed: Column, side: Column, reason: Column, payload: Column) -> Column:
    return F.struct(F.lit(stage).alias("stage"), feed.cast("string").alias("feed"),
                    side.cast("string").alias("side"), reason.cast("string").alias("reason"),
                    payload.cast("string").alias("payload"))


def results(cycles: DataFrame, clustered: bool = True, fraction: float = DEFAULT_FRACTION, summarised: bool = True) -> DataFrame:
    """What classified cycles give: snapshot columns, depth statistics, rejected inputs and failed conversions.

    Bodies and book levels, which take up nearly all space, are left behind, except bodies of rejected
    inputs. So these rows can be stored and read several times, by `snapshots_from`, `summaries_from`,
    `rejects` and `alerts`.
    """
    columns = [*CYCLE_KEY, "ts", *schemas.SNAPSHOT_DATA_COLUMNS, *(f"{f}_ok" for f in SNAPSHOT_FEEDS), "complete", "depth",
               "rejected", "unconverted"]
    rows = cycles.withColumns({"rejected": _rejected_inputs(), "unconverted": _failed_conversions()})
    if not summarised:
        return rows.select(*columns)
    sides = {f"{side}s_t": F.when(F.col("depth"), F.col(f"{side}s_t")) for side in books.SIDES}
    return summarise(rows.withColumns(sides), columns, clustered, fraction, stamp=False)


def _rejected_inputs() -> Column:
    """Align, snapshot and depth rejects of a classified cycle, as one list."""
    none = _null_str()
    has_winner = F.lit(False)
    for f in FEEDS:
        has_winner = has_winner | F.col(f).isNotNull()
    missing = F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FEEDS]),
                       lambda x: x.isNotNull())
    align = F.when(has_winner, F.transform(missing, lambda f: _entry(
        "align", f, none, F.lit("no winning response"), none)))
    snap = F.when(F.col("complete"), F.filter(F.array(*[
        F.when(~F.col(f"{f}_ok"), _entry("snapshot", F.lit(f), none, F.col(f"{f}_reason"),
                                          F.col(f"{f}.body")))
        for f in SNAPSHOT_FEEDS]), lambda x: x.isNotNull()))
    body = F.col("books_full.body")
    sides = F.filter(F.array(*[_entry("depth", F.lit("books_full"), F.lit(s), books.side_reason(s),
                                      body) for s in books.SIDES]),
                     lambda x: x["reason"].isNotNull())
    no_book = F.array(_entry("depth", F.lit("books_full"), none,
                             F.lit("books_full has no data[0]"), body))
    depth = F.when(F.col("snapshot") & ~F.col("lenient"),
                   F.when(F.col("book").isNull(), no_book).otherwise(sides))
    empty = F.array().cast(
        "array<struct<stage:string,feed:string,side:string,reason:string,payload:string>>")
    entries = F.concat(F.coalesce(align, empty), F.coalesce(snap, empty),
                       F.coalesce(depth, empty))
    return entries


def _cycle_rejects(cyc: DataFrame, *keep: str) -> DataFrame:
    """Align, snapshot and depth rejects of classified cycles, in one pass over them,
    so each cycle's bodies are decoded once."""
    return cyc.select(*CYCLE_KEY, *keep, F.inline("rejected" if "rejected" in cyc.columns else _rejected_inputs()))


def _failed_conversions() -> Column:
    """The winning responses (id, feed) of a classified cycle that fail conversion."""
    conversions = F.array(
        *[F.when(F.col("complete") & ~F.col(f"{f}_ok"), F.struct(
            F.col(f"{f}.fetch_id").alias("id"), F.lit(f).alias("feed"))) for f in SNAPSHOT_FEEDS],
        F.when(F.col("snapshot") & ~F.col("lenient"), F.struct(
            F.col("books_full.fetch_id").alias("id"), F.lit("books_full").alias("feed"))))
    return F.filter(conversions, lambda x: x.isNotNull())


def rejects(resp: DataFrame, cycles: DataFrame | None = None, *keep: str) -> DataFrame:
    """Every rejected input with its cycle, stage, feed, side, reason and raw payload.

    `cycles` are the classified cycles of the same responses, or their `results`, if they are at hand. The columns in
    `keep`, of both, tell apart runs that are reported together."""
    fetch = (_fetch_failure(resp).where(~F.col("accepted"))
             .select("fetch_id", *keep, *_reject("fetch", F.col("feed"), _null_str(),
                                          F.concat_ws(": ", F.col("kind"), F.coalesce(
                                              F.col("detail"), F.lit("body is not a JSON object"))),
                                          F.col("body")))
             .dropDuplicates(["fetch_id", *keep]).drop("fetch_id"))
    return fetch.unionByName(_cycle_rejects(classified_cycles(resp) if cycles is None else cycles, *keep))


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rejected inputs of the landed responses, as rows of the rejects table."""
    return rejects(responses(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects counted by stage, feed and side, with the number of cycles affected."""
    return (quarantine_sink(spark, data_dir).groupBy("stage", "feed", "side")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct(F.struct(*CYCLE_KEY)).alias("cycles")))


def ingest_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed cycle: whether it produced a market snapshot and a depth summary."""
    return classified_cycles(responses(spark, data_dir)).select(*CYCLE_KEY, "snapshot", "depth")


def cycle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily collection quality per instrument: cycles seen, complete, snapshots, depth."""
    cyc = classified_cycles(responses(spark, data_dir))
    return (cyc.groupBy("inst_id", utc_date(F.unix_millis("cycle_ts")).alias("date"))
            .agg(F.count(F.lit(1)).alias("cycles"), F.count_if("complete").alias("complete"),
                 F.count_if("snapshot").alias("snapshots"), F.count_if("depth").alias("depth")))


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which an instrument missed snapshots that are due each minute, and how many of its
    cycles were polled in vain there; none means that polling had stopped.

    Cycles are numbered along each instrument's history, so that the difference of two snapshots' numbers
    counts the cycles between them.
    """
    cycles = kept(ingest_cycles(spark, data_dir).select(*CYCLE_KEY, "snapshot"))
    snapshots = kept(numbered(cycles, ["inst_id"], "cycle_ts").where("snapshot").select(*CYCLE_KEY, "number"))
    minutes = (F.unix_micros("cycle_ts") - F.unix_micros("prev_cycle_ts")) / 60_000_000
    return (with_previous(snapshots, ["inst_id"], "cycle_ts", ["number"])
            .select("inst_id", F.col("prev_cycle_ts").alias("last_before"), F.col("cycle_ts").alias("first_after"),
                    (F.floor(minutes + 0.5) - 1).alias("missed"),
                    (F.col("number") - F.col("prev_number") - 1).cast("bigint").alias("attempted"))
            .where("missed > 0"))


def failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert events of the landed responses."""
    return alerts(responses(spark, data_dir))


def alerts(resp: DataFrame, cycles: DataFrame | None = None, *keep: str) -> DataFrame:
    """Alert events: failed fetches, and winning payloads that fail conversion. `keep` is as for `rejects`."""
    fetch = (_fetch_failure(resp).where(F.col("kind").isNotNull())
             .select("fetch_id", *CYCLE_KEY, *keep, "feed", "kind", "detail")
             .dropDuplicates(["fetch_id", *keep]))
    cyc = classified_cycles(resp) if cycles is None else cycles
    failed = F.col("unconverted") if "unconverted" in cyc.columns else _failed_conversions()
    conversion = (cyc.select(*CYCLE_KEY, *keep, F.explode(failed).alias("x"))
                  .select(F.col("x.id").alias("fetch_id"), *CYCLE_KEY, *keep, F.col("x.feed").alias("feed"),
                          F.lit("conversion").alias("kind"), _null_str().alias("detail")))
    return fetch.unionByName(conversion)


def written_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows an ingestion run writes per output table and UTC date."""
    snaps = ingest_market_snapshots(spark, data_dir).groupBy("date").count()
    depth = ingest_depth_summaries_exact(spark, data_dir).groupBy("date").count()
    return (snaps.select(F.lit("market_snapshot").alias("table_name"), "date",
                         F.col("count").alias("n"))
            .unionByName(depth.select(F.lit("depth_summary").alias("table_name"), "date",
                                      F.col("count").alias("n"))))


def ingest_depth_summaries_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depth rows an ingestion run writes, without computing the clusters."""
    cyc = snapshot_cycles(responses(spark, data_dir))
    checked = books.with_book_checks(cyc.where(snapshot.snapshot_ok())).where("lenient")
    return checked.select(*CYCLE_KEY, utc_date("ts").alias("date"))


def cycle_counts(resp: DataFrame) -> DataFrame:
    """Per cycle: distinct fetches, failed ones, and whether every feed has a winner.

    One aggregation by cycle; bodies are parsed map-side and only flags move.
    """
    ok = resp.withColumn("_ok", is_accepted())
    complete = F.lit(True)
    for f in FEEDS:
        complete = complete & F.col(f"_{f}")
    return (ok.groupBy(*CYCLE_KEY)
            .agg(F.count_distinct("fetch_id").alias("n_responses"),
                 F.count_distinct(F.when(~F.col("_ok"), F.col("fetch_id"))).alias("n_failed"),
                 *[F.bool_or(F.col("_ok") & (F.col("feed") == f)).alias(f"_{f}") for f in FEEDS])
            .select(*CYCLE_KEY, "n_responses", "n_failed", complete.alias("complete")))
