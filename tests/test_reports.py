"""Reports over landed responses, with results worked out by hand."""

import pytest

from depthkit.plans import core, depth, quality, snapshots
from tests.test_snapshot import TICKER, body, one_cycle, responses_df

BIG = 9 * 10**18
BOOK = {"asks": [["10", "2", "1"], ["11", "4", "3"], ["12", "6", "3"]], "bids": [["9", "5", "2"], ["8", "5", "4"]], "ts": "1772409600001"}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    bad_book = {"asks": [["10", "-2", "1"]], "bids": []}
    cycles = [("A", 0, one_cycle(BOOK)), ("A", 1, one_cycle(bad_book)), ("A", 2, one_cycle(BOOK, ticker=dict(TICKER, last=""))),
              ("B", 0, [("ticker", body([], code="51001"), 200), ("ticker", None, 503), ("books_full", "{", 200),
                        ("books_full", body([dict(BOOK, asks=[["7", "1", str(BIG)]])]), 200)])]
    folder = str(tmp_path_factory.mktemp("reports"))
    responses_df(spark, cycles).write.parquet(f"{folder}/responses.parquet")
    return folder


def test_cycle_outcomes_and_written_counts(spark, landed):
    out = {(r.inst_id, r.cycle_ts.minute): (r.snapshot, r.depth) for r in quality.ingest_cycles(spark, landed).collect()}
    assert out == {("A", 0): (True, True), ("A", 1): (True, False), ("A", 2): (False, False), ("B", 0): (False, False)}
    counts = {tuple(r) for r in quality.written_counts(spark, landed).collect()}
    assert counts == {("market_snapshot", "2026-03-02", 2), ("depth_summary", "2026-03-02", 1)}


def test_failure_events_and_rejects(spark, landed):
    events = sorted((r.inst_id, r.feed, r.kind, r.detail or "") for r in quality.failure_events(spark, landed).collect())
    assert events == [("A", "books_full", "conversion", ""), ("A", "ticker", "conversion", ""), ("B", "books_full", "malformed", ""),
                      ("B", "ticker", "api", ""), ("B", "ticker", "http", "503")]
    rejects = sorted((r.stage, r.feed, r.side or "", r.n, r.cycles) for r in quality.reject_summary(spark, landed).collect())
    assert rejects == [("align", "candlestick", "", 1, 1), ("align", "order_book", "", 1, 1), ("align", "ticker", "", 1, 1),
                       ("depth", "books_full", "ask", 1, 1), ("depth", "books_full", "bid", 1, 1), ("fetch", "books_full", "", 1, 1),
                       ("fetch", "ticker", "", 2, 1), ("snapshot", "ticker", "", 1, 1)]


def test_approximate_statistics(spark, landed):
    medians = {(r.inst_id, r.cycle_ts.minute, r.side): (r.med_vol, r.med_cnt) for r in depth.approx_depth_medians(spark, landed).collect()}
    assert medians == {("A", 0, "ask"): (4.0, 3.0), ("A", 0, "bid"): (5.0, 2.0), ("A", 2, "ask"): (4.0, 3.0), ("A", 2, "bid"): (5.0, 2.0),
                       ("B", 0, "ask"): (1.0, float(BIG)), ("B", 0, "bid"): (5.0, 2.0)}
    volumes = {(r.inst_id, r.side, r.q): (r.value, r.n_levels) for r in depth.approx_level_volume_quantiles(spark, landed, (0.5, 0.99)).collect()}
    assert volumes["A", "ask", 0.5] == (4.0, 6) and volumes["A", "ask", 0.99] == (6.0, 6) and volumes["A", "bid", 0.5] == (5.0, 4)


def test_books_on_their_own_and_top_books(spark, landed):
    alone = {(r.inst_id, r.cycle_ts.minute): (r.ts, r.tot_vol_ask, r.wavg_vol_ask) for r in depth.depth_only_summary(spark, landed).collect()}
    assert alone == {("A", 0): (1772409600001, 12.0, 136 / 12), ("A", 2): (1772409600001, 12.0, 136 / 12), ("B", 0): (1772409600001, 1.0, 7.0)}
    top = {(r.inst_id, r.cycle_ts.minute): (r.tot_vol_ask, r.med_cnt_ask, r.wavg_vol_bid) for r in depth.top_book_depth_summary(spark, landed).collect()}
    assert top == {("A", 0): (13.0, 4.5, 63.05), ("A", 1): (13.0, 4.5, 63.05)}


def test_one_absurd_count_adds_one_bin_to_the_histogram(spark, landed, monkeypatch):
    monkeypatch.setattr(depth, "DENSE_COUNTS", 4)
    out = depth.dense_order_histogram(spark, landed).where("side = 'ask'").collect()
    assert sorted((r.cnt, r.n_levels) for r in out if r.inst_id == "B") == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 0), (BIG, 1)]
    assert sorted((r.cnt, r.n_levels) for r in out if r.inst_id == "A" and r.cycle_ts.minute == 0) == [(0, 0), (1, 1), (2, 0), (3, 2)]


def test_results_of_cycles_leave_books_behind(spark, landed, tmp_path):
    responses = spark.read.parquet(f"{landed}/responses.parquet")
    stored = quality.results(quality.classified_cycles(responses))
    assert not {"books_full", "book", "asks_t", "bids_t"} & set(stored.columns)
    stored.write.parquet(str(tmp_path / "results"))
    stored = spark.read.schema(stored.schema).parquet(str(tmp_path / "results"))
    direct = depth.ingest_depth_summaries(spark, landed)
    assert core.summaries_from(stored).select(direct.columns).collect() == direct.collect() != []
    direct = snapshots.ingest_market_snapshots(spark, landed)
    assert sorted(core.snapshots_from(stored.where("complete")).collect()) == sorted(direct.collect())
    assert sorted(map(str, quality.rejects(responses, stored).collect())) == sorted(map(str, quality.rejects(responses).collect()))
    assert sorted(map(str, quality.alerts(responses, stored).collect())) == sorted(map(str, quality.alerts(responses).collect()))
