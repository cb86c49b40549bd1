"""Polling one cycle on executors through an injected transport."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from depthkit import schemas
from depthkit.plans import core
from depthkit.sources import exchange
from tests.test_snapshot import one_cycle

BOOK = {"asks": [["1001", "2", "1"]], "bids": [["1000", "4", "2"]], "ts": "123456000"}
CYCLE = dt.datetime(2026, 5, 4, 0, 1, tzinfo=dt.timezone.utc)


def replay(request):
    """Recorded replies (made up for the test); the ticker of BAD-USDT times out."""
    if request["inst_id"] == "BAD-USDT" and request["feed"] == "ticker":
        return None, None, "TimeoutError: timed out"
    bodies = {feed: b for feed, b, _ in one_cycle(BOOK)}
    return 200, bodies[request["feed"]], None


def test_one_row_per_instrument_and_feed(spark):
    requests = spark.createDataFrame([("GOOD-USDT",), ("BAD-USDT",)], "inst_id string")
    got = exchange.poll_cycle(requests, replay, CYCLE)
    assert got.schema == schemas.RESPONSES
    rows = got.collect()
    assert sorted((r.inst_id, r.feed) for r in rows) == sorted(
        (i, f) for i in ("GOOD-USDT", "BAD-USDT") for f, _, _ in exchange.FEED_REQUESTS)
    failed = [r for r in rows if r.http_status is None]
    assert [(r.inst_id, r.feed, r.error) for r in failed] == [
        ("BAD-USDT", "ticker", "TimeoutError: timed out")]
    assert len({r.fetch_id for r in rows}) == len(rows)
    assert all(r.fetched_at >= r.cycle_ts for r in rows)


def test_polled_rows_feed_the_snapshot_job(spark):
    requests = spark.createDataFrame([("GOOD-USDT",), ("BAD-USDT",)], "inst_id string")
    polled = exchange.poll_cycle(requests, replay, CYCLE)
    snaps = core.snapshots_from(core.snapshot_cycles(polled))
    assert [r.inst_id for r in snaps.collect()] == ["GOOD-USDT"]
    assert polled.where(F.col("feed") == "books_full").count() == 2


def test_landing_fetches_each_request_once_in_several_tasks(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def counting(request):
        (calls / f"{request['inst_id']}-{request['feed']}-{uuid.uuid4()}").touch()
        return replay(request)

    requests = spark.createDataFrame([(f"I{i}",) for i in range(40)], "inst_id string").coalesce(1)
    landed = exchange.land_cycle(requests, counting, CYCLE, str(tmp_path / "landing"), tasks=6)
    assert landed.count() == 160 and landed.select("fetch_id").distinct().count() == 160
    assert len(list(calls.iterdir())) == 160
    assert len(list((tmp_path / "landing").glob("part-*"))) > 3


def test_next_cycle_start_is_on_a_period_boundary():
    start = exchange.next_cycle_start(now=1_700_000_030.5, period_s=60)
    assert start == dt.datetime.fromtimestamp(1_700_000_040, dt.timezone.utc)
    assert start.second == 0
