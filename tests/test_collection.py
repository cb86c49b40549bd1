"""The collection job on responses built in the test: failed writes, reruns and side tables."""

import uuid

import pytest

from depthkit import schemas
from depthkit.plans.collection import run_collection
from depthkit.plans import warehouse
from tests.test_snapshot import TICKER, body, one_cycle, responses_df

BOOK = {"asks": [["10", "2", "1"]], "bids": [["9", "4", "2"]]}


@pytest.fixture
def database(spark, tmp_path):
    name = f"collection_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/tables'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_a_failed_write_is_spooled_and_made_up_for(spark, database, tmp_path):
    bad = one_cycle(BOOK, ticker=dict(TICKER, last="?"))
    resp = responses_df(spark, [("A", 0, one_cycle(BOOK)), ("B", 1, one_cycle(BOOK)), ("C", 2, bad),
                                ("D", 3, [("ticker", None, 429)])])
    spooled = spark.createDataFrame([], schemas.SPOOL_FILES)

    def run(write=None):
        counts = run_collection(spark, resp, spooled, database, str(tmp_path / "spool"), write, clustered=False)
        return {(r.table_name, r.date): tuple(r)[2:] for r in counts.collect()}

    def outage(rows, table):
        if table.endswith("market_snapshot"):
            raise RuntimeError("no connection")
        warehouse.append_rows(spark, rows, table)

    day = "2026-03-02"
    assert run(outage) == {("market_snapshot", day): (0, 0, 0, 2, 0), ("depth_summary", day): (0, 0, 2, 0, 2)}
    saved = warehouse.read_spooled(spark, f"{tmp_path}/spool/market_snapshot/*/*", schemas.MARKET_SNAPSHOT_TABLE)
    assert sorted(r.inst_id for r in saved.collect()) == ["A", "B"]
    assert run() == {("market_snapshot", day): (0, 0, 2, 0, 2), ("depth_summary", day): (2, 0, 0, 0, 2)}
    assert run() == {("market_snapshot", day): (2, 0, 0, 0, 2), ("depth_summary", day): (2, 0, 0, 0, 2)}

    alerts = sorted((r.kind, r.feed) for r in spark.table(f"{database}.alerts").collect())
    assert alerts == [("conversion", "ticker"), ("http", "ticker"), ("write", "market_snapshot")]
    assert sorted((r.stage, r.inst_id) for r in spark.table(f"{database}.rejects").collect()) == [("fetch", "D"), ("snapshot", "C")]
    assert sorted(tuple(r) for r in spark.table(f"{database}.audit").collect()) == [
        ("depth_summary", day, 2), ("market_snapshot", day, 2)]
