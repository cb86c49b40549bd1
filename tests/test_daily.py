"""Collection day by day: late and newer answers, failed writes and repeated runs."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from depthkit.operators.snapshot import nest_snapshot
from depthkit.plans import quality, warehouse
from depthkit.plans.core import BOOK_KEY, snapshots_from, summarise
from depthkit.plans.daily import collect_landed, prepare_runs, write_run
from tests.test_snapshot import TICKER, one_cycle, responses_df

BOOK = {"asks": [["10", "2", "1"]], "bids": [["9", "4", "2"]]}
DAYS = ["2026-03-02", "2026-03-03", "2026-03-04", "2026-03-05"]


@pytest.fixture
def database(spark, tmp_path):
    name = f"daily_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/tables'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def landed(spark):
    """Responses made up for the test, by the day on which they land. Later days hold newer answers."""
    bad, newer = one_cycle(BOOK, ticker=dict(TICKER, last="?")), one_cycle(BOOK, ticker=dict(TICKER, last="64"))
    days = [[("A", 0, one_cycle(BOOK)), ("B", 1, one_cycle(BOOK)), ("C", 2, one_cycle(BOOK)[:2])],
            [("B", 1, newer), ("D", 3, one_cycle(BOOK)), ("A", 0, bad)],
            [("C", 2, one_cycle(BOOK)[2:]), ("D", 3, newer)],
            [("D", 3, [("ticker", None, 429)])]]
    out = []
    for number, cycles in enumerate(days):
        shift = F.expr(f"INTERVAL {number} DAYS")
        rows = responses_df(spark, cycles).withColumns({
            "fetched_at": F.col("fetched_at") + shift, "landed_at": F.col("fetched_at") + shift,
            "fetch_id": F.col("fetch_id") + 1000 * number})
        out.append(rows)
    return out


def test_each_run_leaves_what_a_job_over_everything_would(spark, database, tmp_path):
    days, results = landed(spark), []

    def outage(spark, rows, keys, table):
        if table.endswith("market_snapshot"):
            raise RuntimeError("table is read-only")
        return warehouse.revise_cycles(spark, rows, keys, table)

    def run(number, revise=warehouse.revise_cycles, rows=None):
        done = collect_landed(spark, days[number] if rows is None else rows, DAYS[number], database,
                              str(tmp_path / "spool"), revise, clustered=False, initial_delay=0.01)
        return {r.table_name: tuple(r)[2:] for r in done.collect()}

    assert run(0) == dict.fromkeys(["market_snapshot", "depth_summary"], (0, 2, 0, 0, 0, 2))
    # The failed write would have replaced B, added D and removed A.
    assert run(1, outage) == {"market_snapshot": (0, 0, 0, 0, 2, 2), "depth_summary": (0, 1, 1, 1, 0, 2)}
    # B and D come back without their responses; then C is complete, D has a newer answer, and A goes.
    assert run(2) == {"market_snapshot": (2, 1, 1, 1, 0, 3), "depth_summary": (0, 1, 1, 0, 0, 3)}
    assert run(3) == dict.fromkeys(["market_snapshot", "depth_summary"], (0, 0, 0, 0, 0, 3))
    assert run(2, rows=days[2].limit(0)) == {"market_snapshot": (2, 1, 1, 1, 0, 3), "depth_summary": (0, 1, 1, 0, 0, 3)}

    everything = days[0]
    for rows in days[1:]:
        everything = everything.unionByName(rows)
    cycles = quality.classified_cycles(everything)
    expected = {"market_snapshot": nest_snapshot(snapshots_from(cycles.where("complete"))),
                "depth_summary": summarise(cycles, BOOK_KEY, False, 0.75, keep=F.col("depth"))}
    for name, rows in expected.items():
        held = spark.table(f"{database}.{name}").select(rows.columns)
        assert sorted(map(str, held.collect())) == sorted(map(str, rows.collect()))
    failed = spark.table(f"{database}.alerts").where("kind = 'write'").collect()
    assert [(r.feed, r.detail) for r in failed] == [("market_snapshot", "RuntimeError: table is read-only")]
    assert spark.table(f"{database}.rejects").where("stage = 'fetch'").count() == 1


def test_unchanged_winners_are_not_decoded_again(spark, database, tmp_path):
    rows = landed(spark)[0]
    collect_landed(spark, rows, DAYS[0], database, str(tmp_path / "spool"), clustered=False)
    again = collect_landed(spark, rows, DAYS[1], database, str(tmp_path / "spool"), clustered=False)
    assert {tuple(r)[2:] for r in again.collect()} == {(0, 0, 0, 0, 0, 2)}
    assert spark.table(f"{database}.winners").where(F.col("run_date") == DAYS[1]).count() == 0


def test_days_prepared_together_are_written_as_if_each_ran_alone(spark, database, tmp_path):
    days = landed(spark)
    rows = days[0].withColumn("run_date", F.lit(DAYS[0]))
    for date, more in zip(DAYS[1:], days[1:]):
        rows = rows.unionByName(more.withColumn("run_date", F.lit(date)))
    prepared, results = prepare_runs(spark, rows, DAYS, database, clustered=False), []

    def outage(spark, rows, keys, table):
        if table.endswith("market_snapshot"):
            raise RuntimeError("table is read-only")
        return warehouse.revise_cycles(spark, rows, keys, table)

    for date in DAYS:
        done = write_run(spark, prepared, date, database, str(tmp_path / "spool"),
                         outage if date == DAYS[1] else warehouse.revise_cycles, initial_delay=0.01)
        results.append({r.table_name: tuple(r)[2:] for r in done.collect()})
    assert results == [
        dict.fromkeys(["market_snapshot", "depth_summary"], (0, 2, 0, 0, 0, 2)),
        {"market_snapshot": (0, 0, 0, 0, 2, 2), "depth_summary": (0, 1, 1, 1, 0, 2)},
        {"market_snapshot": (2, 1, 1, 1, 0, 3), "depth_summary": (0, 1, 1, 0, 0, 3)},
        dict.fromkeys(["market_snapshot", "depth_summary"], (0, 0, 0, 0, 0, 3))]
    assert [r.run_date for r in spark.table(f"{database}.rejects").where("stage = 'fetch'").collect()] == [DAYS[3]]
    assert prepare_runs(spark, rows, DAYS, database, clustered=False) == {}
