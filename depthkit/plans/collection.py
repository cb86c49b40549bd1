"""The collection job: from landed responses and spooled records to complete warehouse tables.

A run first replays the spool. Then it writes the snapshots and depth summaries that their tables
lack, each table by itself, so that one failed write never holds up the other. Rows of a failed
write go to the spool as JSON, and the next run writes them. Rejected inputs, alerts and the counts
of rows really written are appended to tables of their own. A run that repeats another adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthkit import CYCLE_KEY, schemas
from depthkit.functions.clock import utc_date
from depthkit.operators.snapshot import nest_snapshot
from depthkit.plans import quality, warehouse
from depthkit.plans.core import snapshots_from, summaries_from
from depthkit.session import kept

SPOOL_TARGETS = {"realtime": "market_snapshot", "glass": "depth_summary"}
COUNTS = ("held", "replayed", "written", "spooled", "total")
TABLES = schemas.TABLE_SCHEMAS | {"alerts": schemas.ALERTS_TABLE, "audit": schemas.AUDIT_TABLE}


def cycle_date() -> Column:
    return utc_date(F.unix_millis("cycle_ts"))


def counted(rows: DataFrame, table: Column, what: str) -> DataFrame:
    """Rows by table and date, as the count `what`."""
    by_date = rows.groupBy(table.alias("table_name"), cycle_date().alias("date")).agg(F.count(F.lit(1)).alias("n"))
    return by_date.select("table_name", "date", *((F.col("n") if c == what else F.lit(0).cast("long")).alias(c) for c in COUNTS))


def append_unseen(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Appends the rows that the table does not hold yet, whatever their columns."""
    held = spark.table(table)
    warehouse.append_rows(spark, kept(kept(rows.select(held.columns)).exceptAll(held)), table, required=())


def run_collection(spark: SparkSession, responses: DataFrame, spool_files: DataFrame, database: str, spool_dir: str,
                   write: Callable[[DataFrame, str], None] | None = None, batches: Sequence[Column] = (),
                   clustered: bool = True) -> DataFrame:
    """Runs the job against the tables of `database`, creating those that are missing.

    `write` appends rows to a table (by default with its schema checked). `batches` are conditions
    that split new rows into writes of their own; without any, each table is written at once.
    Returns a row for each table and UTC date of the cycles: rows `held` before, `replayed` from the
    spool, `written`, `spooled` because their write failed, and `total` in the end.
    """
    warehouse.provision_tables(spark, database, tables=TABLES)
    names = {name: f"{database}.{name}" for name in TABLES}
    write = write or (lambda rows, table: warehouse.append_rows(spark, rows, table) and None)
    batches = batches or (F.lit(True),)
    counts = [kept(counted(spark.table(names[name]), F.lit(name), "held")) for name in SPOOL_TARGETS.values()]

    replayed = warehouse.replay_spool(spark, spool_files, {p: names[t] for p, t in SPOOL_TARGETS.items()},
                                      ledger=f"{database}.spool_ledger")
    counts.append(counted(replayed, F.col("table_name"), "replayed"))

    cycles = quality.results(quality.classified_cycles(responses), clustered).persist()
    try:
        new_rows = {"market_snapshot": nest_snapshot(snapshots_from(cycles.where("complete"))),
                    "depth_summary": summaries_from(cycles)}
        failures = []
        for name, rows in new_rows.items():
            held = spark.table(names[name]).select(*CYCLE_KEY).distinct()
            new = kept(rows.join(held, list(CYCLE_KEY), "left_anti"))
            for number, batch in enumerate(batches):
                part = new.where(batch)
                folder = f"{spool_dir.rstrip('/')}/{name}/{uuid.uuid4()}"
                written = warehouse.write_or_spool(part, lambda df, t=names[name]: write(df, t), folder, number)
                counts.append(counted(part, F.lit(name), "written" if written else "spooled"))
                if not written:
                    failures.append((None, None, None, name, "write", f"rows saved in {folder}"))
        append_unseen(spark, quality.rejects(responses, cycles), names["rejects"])
        append_unseen(spark, quality.alerts(responses, cycles), names["alerts"])
        warehouse.append_rows(spark, spark.createDataFrame(failures, schemas.ALERTS_TABLE), names["alerts"], required=())
    finally:
        cycles.unpersist()

    counts += [counted(spark.table(names[name]), F.lit(name), "total") for name in SPOOL_TARGETS.values()]
    result = kept(reduce(DataFrame.unionByName, counts).groupBy("table_name", "date")
                  .agg(*(F.sum(c).alias(c) for c in COUNTS)))
    warehouse.append_rows(spark, result.where("written > 0").select("table_name", "date", F.col("written").alias("n")),
                          names["audit"], required=())
    return result
