"""Incremental ingestion over landed files, against the batch job on the same rows."""

from pyspark.sql import functions as F

from depthkit.plans import core, quality
from depthkit.streaming.ingest import CycleIngestion, response_stream
from tests.test_snapshot import TICKER, TICKER_MS, body, one_cycle, responses_df

BOOK = {"asks": [["1001", "2", "1"], ["1002", "1", "3"]],
        "bids": [["1000", "4", "2"], ["999", "1", "1"]], "ts": "123456000"}


def _cycles():
    late = one_cycle(BOOK)
    superseded = one_cycle(BOOK) + [("ticker", body([dict(TICKER, ts=TICKER_MS + 999)]), 200)]
    return [("AAA-USDT", 0, one_cycle(BOOK)), ("BBB-USDT", 0, late), ("CCC-USDT", 1, superseded)]


def _split(resp):
    """Batch 1: everything but BBB's ticker and CCC's second ticker; batch 2: those two,
    plus a re-delivered copy of one batch-1 row."""
    second = ((F.col("inst_id") == "BBB-USDT") & (F.col("feed") == "ticker")) | (
        (F.col("inst_id") == "CCC-USDT") & (F.col("feed") == "ticker")
        & (F.col("fetch_id") == resp.where("inst_id = 'CCC-USDT' AND feed = 'ticker'")
           .agg(F.max("fetch_id")).first()[0]))
    first = resp.where(~second)
    redelivered = first.where("inst_id = 'AAA-USDT' AND feed = 'order_book'")
    return first, resp.where(second).unionByName(redelivered)


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _run(spark, ingest, landing, checkpoint):
    q = ingest.start(response_stream(spark, landing), checkpoint, {"availableNow": True})
    q.awaitTermination()


def test_stream_matches_batch_across_restarts(spark, tmp_path):
    resp = responses_df(spark, _cycles())
    # CCC's second ticker is fetched later, so it supersedes the first one.
    resp = resp.withColumn("fetched_at", F.when(
        (F.col("inst_id") == "CCC-USDT") & (F.col("feed") == "ticker"),
        F.col("fetched_at") + F.expr("INTERVAL 1 second") * F.col("fetch_id")).otherwise(
        F.col("fetched_at")))
    first, second = _split(resp)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    ingest = CycleIngestion(spark, str(tmp_path / "state"), outputs=("market_snapshot",),
                            clustered=False)

    _land(first, landing)
    _run(spark, ingest, landing, checkpoint)
    after_first = {r.inst_id: r.ts for r in ingest.current_rows("market_snapshot").collect()}
    assert after_first == {"AAA-USDT": TICKER_MS, "CCC-USDT": TICKER_MS}

    # A new run from the same checkpoint picks up only the new file.
    _land(second, landing)
    _run(spark, ingest, landing, checkpoint)
    got = ingest.current_rows("market_snapshot")
    want = core.snapshots_from(core.snapshot_cycles(first.unionByName(second)))
    cols = ["inst_id", "cycle_ts", "ts", "date", "time", "last", "close"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(
        map(tuple, want.select(*cols).collect()))
    assert {r.inst_id: r.ts for r in got.collect()} == {
        "AAA-USDT": TICKER_MS, "BBB-USDT": TICKER_MS, "CCC-USDT": TICKER_MS + 999}


def test_redoing_a_batch_changes_nothing(spark, tmp_path):
    resp = responses_df(spark, _cycles()[:1])
    ingest = CycleIngestion(spark, str(tmp_path / "state"), outputs=("market_snapshot",),
                            clustered=False)
    ingest.process(resp, 0)
    before = sorted(map(tuple, ingest.current_rows("market_snapshot").collect()))
    ingest.process(resp, 0)
    assert sorted(map(tuple, ingest.current_rows("market_snapshot").collect())) == before
    assert len(before) == 1 and before[0][0] == "AAA-USDT"


class ReadOnlySnapshots(CycleIngestion):
    def save(self, rows, name, batch_id):
        if name == "market_snapshot":
            raise PermissionError("table is read-only")
        super().save(rows, name, batch_id)


def test_alerts_name_failed_fetches_and_the_reason_of_failed_writes(spark, tmp_path):
    failed = [("ticker", None, 500)]
    resp = responses_df(spark, [*_cycles(), ("DDD-USDT", 0, failed)])
    _land(resp, str(tmp_path / "landing"))
    ingest = ReadOnlySnapshots(spark, str(tmp_path / "state"), outputs=("market_snapshot", "alerts"), clustered=False)
    _run(spark, ingest, str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    alerts = ingest.alerts()
    writes = alerts.where("kind = 'write'").collect()
    assert [(r.table_name, r.detail, r.n_rows) for r in writes] == [
        ("market_snapshot", "PermissionError: table is read-only", 3)]
    want = quality.alerts(resp)
    got = alerts.where("kind <> 'write'").select(want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and want.count() == 1
