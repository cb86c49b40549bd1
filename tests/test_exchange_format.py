"""Reading an exchange that the test makes up through its data source, once and as a stream."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from depthkit import FEEDS, schemas
from depthkit.sources import exchange_source

MINUTE = 60_000_000
DUE = [(1 * MINUTE, ["A", "B"]), (2 * MINUTE, ["A", "B", "C"]), (3 * MINUTE, ["C"])]


@pytest.fixture
def asked(spark, tmp_path):
    """Registers the exchange; returns the requests that have reached it."""
    calls = tmp_path / "calls"
    calls.mkdir()

    def transport(request):
        (calls / f"{request['inst_id']}.{request['cycle_ts'].minute}.{request['feed']}.{uuid.uuid4()}").touch()
        return (None, None, "timed out") if request["inst_id"] == "C" else (200, f"{request['feed']}\n", None)

    exchange_source.register(spark, transport, lambda after, until: [x for x in DUE if after < x[0] <= until], "made_up")
    return lambda: sorted(tuple(path.name.split(".")[:3]) for path in calls.iterdir())


def expected(minutes, feeds=FEEDS, instruments="ABC"):
    return sorted((inst, str(cycle // MINUTE), feed) for cycle, due in DUE for inst in due for feed in feeds
                  if cycle // MINUTE in minutes and inst in instruments)


def keys(rows):
    return sorted((r.inst_id, str(r.cycle_ts.minute), r.feed) for r in rows.collect())


def test_filters_become_fewer_requests_and_answers_are_reused(spark, tmp_path, asked):
    reader = spark.read.format("made_up").options(landing=str(tmp_path / "landing"), until=2 * MINUTE, group=1)
    tickers = reader.load().where(F.col("inst_id").isin("A", "C") & (F.col("feed") == "ticker") & F.col("fetch_id").isNotNull())
    assert keys(tickers) == asked() == expected([1, 2], ["ticker"], "AC")
    source = reader.load()
    assert source.schema == schemas.RESPONSES
    assert keys(source) == asked() == expected([1, 2])
    assert sorted(map(str, source.collect())) == sorted(
        map(str, exchange_source.landed_responses(spark, str(tmp_path / "landing")).collect()))
    assert {(r.inst_id == "C", r.http_status, r.body == f"{r.feed}\n", r.error) for r in source.collect()} == {
        (False, 200, True, None), (True, None, False, "timed out")}


def test_nothing_due_or_wanted_gives_no_rows(spark, tmp_path, asked):
    reader = spark.read.format("made_up").option("landing", str(tmp_path / "landing"))
    assert reader.option("until", 5).load().count() == 0
    assert reader.options(until=9 * MINUTE, instruments=json.dumps(["Z"])).load().count() == 0
    assert reader.options(until=9 * MINUTE).load().where("feed = 'other'").count() == 0
    assert asked() == []


def test_a_restarted_stream_asks_for_nothing_twice(spark, tmp_path, asked):
    def run(until, crash=False):
        def write(batch, number):
            batch.write.mode("overwrite").parquet(f"{tmp_path}/out/batch={number}")
            if crash:
                raise RuntimeError("stopped by the test")
        stream = spark.readStream.format("made_up").options(
            landing=str(tmp_path / "landing"), until=until, feeds=json.dumps(["ticker", "order_book"])).load()
        return stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(
            availableNow=True).start()

    run(1 * MINUTE).awaitTermination()
    assert asked() == expected([1], ["ticker", "order_book"])
    with pytest.raises(Exception, match="stopped by the test"):
        run(2 * MINUTE, crash=True).awaitTermination()
    for _ in range(2):
        run(3 * MINUTE).awaitTermination()
    assert keys(spark.read.parquet(f"{tmp_path}/out")) == asked() == expected([1, 2, 3], ["ticker", "order_book"])


def test_of_missed_minutes_only_the_last_is_polled():
    due = exchange_source.every_minute(["A"])
    assert due(0, 5 * MINUTE + 7) == [(5 * MINUTE, ["A"])]
    assert due(5 * MINUTE + 7, 5 * MINUTE + 9) == []


def test_cycles_of_a_day_share_a_task_and_a_file(spark, tmp_path, asked):
    source = spark.read.format("made_up").options(landing=str(tmp_path / "landing"), until=9 * MINUTE).load()
    assert keys(source) == asked() == expected([1, 2, 3])
    assert source.rdd.getNumPartitions() == len(list((tmp_path / "landing").rglob("[!._]*.parquet"))) == 1
    smaller = spark.read.format("made_up").options(landing=str(tmp_path / "landing"), until=9 * MINUTE, group=4).load()
    assert smaller.rdd.getNumPartitions() == 2
    assert keys(smaller) == asked() == expected([1, 2, 3])
