"""Collection run by run: each run takes newly landed responses only, and revises the cycles they change.

What a run needs of earlier ones is kept in tables beside its outputs:

- `winners`: the winning responses of each cycle, in the version of each run that changed them. A run
  reads those of the dates that its responses belong to, and decodes cycles only if a winner changed.
- `spool_manifest`: batches of rows whose write failed, and whether they were restored since.
- `audit`: what each run did to each table. A run that is recorded is not done again, and one
  that broke off is done again as a whole, to the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from depthkit import CYCLE_KEY, FEEDS, schemas
from depthkit.functions.clock import utc_date
from depthkit.operators.responses import align_feeds
from depthkit.operators.snapshot import nest_snapshot
from depthkit.operators.statistics import DEFAULT_FRACTION
from depthkit.plans import quality, warehouse
from depthkit.plans.core import BOOK_KEY, snapshots_from, summarise
from depthkit.session import ensure_checkpoint_dir, kept

OUTPUTS = ("market_snapshot", "depth_summary")
COUNTS = ("restored", "inserted", "replaced", "removed", "spooled", "total")
CYCLE_DATE = StructField("cycle_date", StringType(), True, {"comment": "UTC date of cycle_ts"})
WINNER = StructType([StructField("fetched_at", TimestampType()), StructField("fetch_id", LongType()),
                     StructField("body", StringType())])
RUN_DATE = StructField("run_date", StringType())

TABLES = {name: StructType([*schemas.TABLE_SCHEMAS[name].fields, CYCLE_DATE]) for name in OUTPUTS} | {
    "rejects": StructType([*schemas.REJECTS_TABLE.fields, RUN_DATE]), "alerts": StructType([*schemas.ALERTS_TABLE.fields, RUN_DATE]),
    "winners": StructType(schemas.KEY_FIELDS + [StructField(f, WINNER) for f in FEEDS] + [CYCLE_DATE, RUN_DATE]),
    "spool_manifest": StructType([StructField(c, StringType()) for c in ("table_name", "run_date", "state")]),
    "audit": StructType([RUN_DATE, StructField("table_name", StringType())] + [StructField(c, LongType()) for c in COUNTS])}
PARTITIONS = {name: ("cycle_date",) for name in OUTPUTS} | {
    "winners": ("cycle_date", "run_date"), "rejects": ("run_date",), "alerts": ("run_date",)}


def provision(spark: SparkSession, database: str) -> None:
    """Creates the tables of the job that are missing; `audit` is the last."""
    if spark.catalog.tableExists(f"{database}.audit"):
        return
    for name, schema in TABLES.items():
        spark.sql(warehouse.create_table_sql(f"{database}.{name}", schema, PARTITIONS.get(name, ())))


def cycle_date():
    return utc_date(F.unix_millis("cycle_ts")).alias("cycle_date")


def changed_cycles(spark: SparkSession, responses: DataFrame, run_dates: Sequence[str], winners: str) -> DataFrame:
    """The cycles for which a run's responses hold a new winner, with all winners so far; saved in `winners`.

    Responses have the `run_date` of their run. A cycle comes once for each run that changes it.
    """
    dates = [r[0] for r in responses.select(cycle_date()).distinct().collect()]  # a few days in a usual run
    new = align_feeds(responses.repartition(*CYCLE_KEY), FEEDS, required=(), keys=(*CYCLE_KEY, "run_date"))
    held = spark.table(winners).where(F.col("cycle_date").isin(dates) & (F.col("run_date") < min(run_dates)))
    held = (held.join(responses.select(*CYCLE_KEY), list(CYCLE_KEY), "left_semi").groupBy(*CYCLE_KEY)
            .agg(*(F.max(f).alias(f"held_{f}") for f in FEEDS)))
    runs = Window.partitionBy(*CYCLE_KEY).orderBy("run_date")
    upto, before = (runs.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
    merged = new.join(held, list(CYCLE_KEY), "left").select(
        *CYCLE_KEY, "run_date", *(F.greatest(F.max(f).over(upto), f"held_{f}").alias(f) for f in FEEDS),
        *(F.greatest(F.max(f).over(before), f"held_{f}")["fetch_id"].alias(f"last_{f}") for f in FEEDS))
    same = F.lit(True)
    for f in FEEDS:
        same = same & F.col(f"{f}.fetch_id").eqNullSafe(F.col(f"last_{f}"))
    merged = merged.where(~same).select(*CYCLE_KEY, *FEEDS, cycle_date(), "run_date")
    warehouse.replace_partitions(spark, merged, winners)
    return spark.table(winners).where(F.col("cycle_date").isin(dates) & F.col("run_date").isin(list(run_dates)))


def prepare_runs(spark: SparkSession, responses: DataFrame, run_dates: Sequence[str], database: str,
                 clustered: bool = True) -> dict[str, DataFrame]:
    """Decodes what the runs of `run_dates` have to write, all in one pass, for `write_run`.

    Responses have the `run_date` on which they landed, and those of other runs are ignored. Each run's
    rows rest on its own responses and on what earlier runs kept. Rejects and alerts are written at once.
    Returns the changed cycles (`keys`) and each table's new rows, by `run_date`.
    """
    provision(spark, database)
    names = {name: f"{database}.{name}" for name in TABLES}
    recorded = spark.table(names["audit"]).where(F.col("run_date").isin(list(run_dates))).groupBy("run_date").count().collect()
    recorded = {r[0]: r[1] for r in recorded}
    due = [date for date in run_dates if recorded.get(date, 0) < len(OUTPUTS)]
    if not due:
        return {}
    responses = responses.where(F.col("run_date").isin(due))
    cycles = kept(quality.classify(changed_cycles(spark, responses, due, names["winners"])))  # decoded once for all that follows
    fresh = F.col("run_date").isin([date for date in due if date not in recorded])
    for report, rows in (("rejects", quality.rejects), ("alerts", quality.alerts)):
        warehouse.replace_partitions(spark, rows(responses.where(fresh), cycles.where(fresh), "run_date"), names[report])

    folder = f"{ensure_checkpoint_dir(spark)}/runs-{uuid.uuid4()}"

    def by_run(name: str, rows: DataFrame) -> DataFrame:
        rows.write.partitionBy("run_date").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    new_rows = {"market_snapshot": nest_snapshot(snapshots_from(cycles.where("complete"), "run_date"), "run_date"),
                "depth_summary": summarise(cycles, (*BOOK_KEY, "run_date"), clustered, DEFAULT_FRACTION, keep=F.col("depth"))}
    empty = {name: spark.table(names[name]).limit(0) for name in OUTPUTS}
    return {"keys": by_run("keys", cycles.select(*CYCLE_KEY, "cycle_date", "run_date"))} | {
        name: by_run(name, rows.withColumn("cycle_date", cycle_date()).unionByName(empty[name], allowMissingColumns=True))
        for name, rows in new_rows.items()}


def write_run(spark: SparkSession, prepared: dict[str, DataFrame], run_date: str, database: str, spool_dir: str,
              revise: Callable[..., dict[str, int]] = warehouse.revise_cycles, initial_delay: float = 1.0) -> DataFrame:
    """Writes one of the runs that `prepare_runs` got ready, as `collect_landed` describes; the earliest goes first."""
    names = {name: f"{database}.{name}" for name in TABLES}
    runs = spark.table(names["audit"]).where(F.col("run_date") == run_date)
    done = {r["table_name"] for r in runs.collect()}
    for name in OUTPUTS:
        if name not in done:
            rows, keys = (prepared[part].where(F.col("run_date") == run_date).drop("run_date") for part in (name, "keys"))
            _write_table(spark, name, rows, keys, run_date, names, f"{spool_dir.rstrip('/')}/{name}", revise, initial_delay)
    return spark.table(names["audit"]).where(F.col("run_date") == run_date)


def collect_landed(spark: SparkSession, responses: DataFrame, run_date: str, database: str, spool_dir: str,
                   revise: Callable[..., dict[str, int]] = warehouse.revise_cycles, clustered: bool = True,
                   initial_delay: float = 1.0) -> DataFrame:
    """One run over the responses that landed on `run_date`; runs have to follow in the order of their dates.

    Afterwards each table holds what a job over everything landed so far would give. `revise` writes to a
    table (see `warehouse.revise_cycles`). If it keeps failing, the table stays as it was, an alert gives the
    reason, and the rows due wait in `spool_dir`. The next run restores them first, without their responses.

    Returns a row for each table: rows `restored` from the spool, cycles `inserted`, `replaced` and `removed`,
    rows `spooled`, and the table's `total`. A run that was done before changes nothing. To catch up on many
    days, call `prepare_runs` for all of them and then `write_run` for each.
    """
    prepared = prepare_runs(spark, responses.withColumn("run_date", F.lit(run_date)), [run_date], database, clustered)
    return write_run(spark, prepared, run_date, database, spool_dir, revise, initial_delay)


def _write_table(spark: SparkSession, name: str, rows: DataFrame, keys: DataFrame, run_date: str, names: dict[str, str],
                 spool_dir: str, revise: Callable[..., dict[str, int]], initial_delay: float) -> None:
    table, manifest, columns = names[name], names["spool_manifest"], [*CYCLE_KEY, "cycle_date"]
    batches = spark.table(manifest).where(F.col("table_name") == name).groupBy("run_date")
    batches = batches.agg(F.bool_or(F.col("state") == "restored").alias("restored"))
    waiting = [r["run_date"] for r in batches.where(~F.col("restored") & (F.col("run_date") < run_date)).orderBy("run_date").collect()]
    saved = {date: warehouse.read_spooled(spark, f"{spool_dir}/{date}", TABLES[name]) for date in waiting}
    for batch in saved.values():  # cycles that lost their row in a failed write have only a key there
        keys = keys.unionByName(batch.where("ts is null").select(columns)).distinct()
    counts = dict.fromkeys(COUNTS, 0)

    def record(date: str, state: str) -> None:
        warehouse.append_rows(spark, spark.createDataFrame([(name, date, state)], TABLES["spool_manifest"]), manifest, required=())

    def write() -> None:
        while waiting:
            batch = saved[waiting[0]].where("ts is not null")
            restored = revise(spark, batch, batch.select(columns), table)
            counts["restored"] += restored["inserted"] + restored["replaced"]
            record(waiting.pop(0), "restored")
        counts.update(revise(spark, rows, keys, table))

    error = warehouse.attempt(write, initial_delay=initial_delay)
    if error is not None:
        lost = keys.join(rows.select(*CYCLE_KEY), list(CYCLE_KEY), "left_anti")
        warehouse.save_spooled(rows.unionByName(lost, allowMissingColumns=True), f"{spool_dir}/{run_date}")
        record(run_date, "saved")
        counts["spooled"] = rows.count()
        alert = spark.createDataFrame([(None, None, None, name, "write", error, run_date)], TABLES["alerts"])
        warehouse.append_rows(spark, alert, names["alerts"], required=())
    counts["total"] = spark.table(table).count()
    done = spark.createDataFrame([(run_date, name, *(counts[c] for c in COUNTS))], TABLES["audit"])
    warehouse.append_rows(spark, done, names["audit"], required=())
