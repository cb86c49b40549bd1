"""Snapshots, depth summaries and rejects of cycles built in the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from depthkit import schemas
from depthkit.functions.clock import local_date_time, utc_date, utc_time
from depthkit.functions.numbers import json_double, json_long
from depthkit.operators.responses import is_accepted, with_envelope
from depthkit.plans import core, quality

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)

# Replies invented for the test, for an instrument that does not exist.
TICKER_MS = 1_772_412_245_678  # 2026-03-02 00:44:05 UTC
TICKER = {"instId": "KOI-EURX", "instType": "SWAP", "ts": str(TICKER_MS), "last": "63.1", "lastSz": "0.4",
          "bidPx": "63.05", "bidSz": "7.5", "askPx": "63.2", "askSz": "2", "open24h": "58.9", "low24h": "57.35",
          "high24h": "66.6", "vol24h": "48211", "volCcy24h": "2.9e6", "sodUtc8": "59.4", "sodUtc0": "60.2"}
CANDLE = [str(TICKER_MS - 5_678), "61.25", "64.5", "60.75", "63", "812.5", "51000.25", "51200.75", "1"]


def body(data, code="0"):
    return json.dumps({"code": code, "msg": "", "data": data})


def responses_df(spark, cycles):
    rows, fid = [], 0
    for inst, minute, feeds in cycles:
        cycle = T0 + dt.timedelta(minutes=minute)
        for feed, b, status in feeds:
            fid += 1
            rows.append((fid, inst, cycle, feed, cycle + dt.timedelta(seconds=1), status, b, None,
                         cycle + dt.timedelta(seconds=2)))
    return spark.createDataFrame(rows, schemas.RESPONSES)


def one_cycle(book_full, top=None, ticker=TICKER, status=200):
    top = top or {"bids": [["63.05", "7.5", "0", "4"]], "asks": [["63.2", "2", "0", "3"], ["63.4", "11", "0", "6"]]}
    return [("order_book", body([top]), status), ("candlestick", body([CANDLE]), 200),
            ("ticker", body([ticker]), 200), ("books_full", body([book_full]), 200)]


def test_cycle_with_an_empty_book_gives_a_snapshot_but_no_depth(spark):
    resp = responses_df(spark, [("KOI-EURX", 0, one_cycle({"bids": [], "asks": []}))])
    cyc = core.snapshot_cycles(resp)
    (s,) = core.snapshots_from(cyc).collect()
    assert (s.ts, s.date, s.time) == (TICKER_MS, "2026-03-02", "00:44:05")
    assert [tuple(x) for x in s.bids] == [(63.05, 7.5, 4)]
    assert [tuple(x) for x in s.asks] == [(63.2, 2.0, 3), (63.4, 11.0, 6)]
    assert (s.open, s.high, s.low, s.close, s.volume, s.volCcy, s.volCcyQuote, s.confirm) == (
        61.25, 64.5, 60.75, 63.0, 812.5, 51000.25, 51200.75, "1")
    assert (s.instType, s.instId, s.last, s.volCcy24h, s.sodUtc8) == ("SWAP", "KOI-EURX", 63.1, 2.9e6, 59.4)
    assert core.depth_summaries(cyc, clustered=False).count() == 0
    rej = quality.rejects(resp).where("stage = 'depth'").collect()
    assert {r.side for r in rej} == {"ask", "bid"}


def test_extreme_values_harm_no_other_cycle(spark):
    def book(*asks):
        return {"asks": [list(map(str, level)) for level in asks], "bids": [["1", "1", "1"]]}
    far = dict(TICKER, ts="9223372036854775807")
    big = 9 * 10**18
    resp = responses_df(spark, [
        ("A", 0, one_cycle(book((10, 1, 1), (11, 3, 1)), ticker=far)),
        ("A", 1, one_cycle(book((10, 1, big), (11, 3, big)))),
        ("A", 2, one_cycle(book((10, "1e21", 1), (11, 1, 1), (12, "4E+21", 1)))),
        ("A", 3, one_cycle(book((10, 6 * 10**19, 1), (11, 6 * 10**19, 1), (12, 6 * 10**19, 1), (13, 1, 1)))),
        ("A", 4, one_cycle(book((10, "1e-19", 1), (11, "0.0000000000000000003", 1)))),
        ("A", 5, one_cycle(book((10, 1, 1), (11, 3, 1)))),
    ])
    cyc = core.snapshot_cycles(resp)
    out = {r.cycle_ts.minute: r for r in core.depth_summaries(cyc, clustered=True).collect()}
    assert {m: tuple(r.rng_vol_ask) for m, r in out.items()} == {
        1: (11.0, 11.0), 2: (12.0, 12.0), 3: (10.0, 12.0), 4: (11.0, 11.0), 5: (11.0, 11.0)}
    assert out[1].wavg_cnt_ask == 10.5 and out[1].med_cnt_ask == big
    assert [(r.feed, r.cycle_ts.minute) for r in quality.rejects(resp).collect()] == [("ticker", 0)]


def test_only_whole_json_objects_are_accepted(spark):
    good = '{"code": "0", "data": []}'
    texts = [good, good + " trailing", good + "]", good + good, f"[{good}]", '{"code": "0", "x": NaN}', "{'code': '0'}", "0", "", None,
             f" {good}\n", '{"code": 0}', '{"code": "0", "data": [']
    df = spark.createDataFrame([(i, t, 200) for i, t in enumerate(texts)], "i int, body string, http_status int")
    assert sorted(r.i for r in df.where(is_accepted()).collect()) == [0, 10, 11]
    assert sorted(r.i for r in with_envelope(df).where("accepted").collect()) == [0, 10, 11]


def test_depth_row_uses_ticker_ts_and_first_25_levels(spark):
    book = {"ts": "999", "asks": [["1001", "2", "3"]], "bids": [["1000", "4", "1"]]}
    top = {"bids": [[1000 - i, 1, 0, 1] for i in range(30)],
           "asks": [[1001 + i, 1, 0, 1] for i in range(25)] + [["bad", "x", "0", "1.0"]]}
    resp = responses_df(spark, [("X-Y", 0, one_cycle(book, top=top))])
    cyc = core.snapshot_cycles(resp)
    s = core.snapshots_from(cyc).collect()[0]
    assert len(s.bids) == 25 and len(s.asks) == 25
    d = core.depth_summaries(cyc, clustered=True).collect()[0]
    assert d.ts == TICKER_MS and d.wavg_vol_ask == 1001.0 and d.med_cnt_ask == 3.0


def test_bad_values_drop_the_cycle_and_are_quarantined(spark):
    bad_ticker = dict(TICKER, last="nan")
    fine = {"asks": [["1", "1", "1"]], "bids": [["1", "1", "1"]]}
    bad_book = {"asks": [["1", "1", "1.0"]], "bids": [["1", "1", "1"]]}
    resp = responses_df(spark, [
        ("A-B", 0, one_cycle(fine, ticker=bad_ticker)),
        ("A-B", 1, one_cycle(bad_book)),
        ("A-B", 2, one_cycle(fine)[:3]),
    ])
    cyc = core.snapshot_cycles(resp)
    assert core.snapshots_from(cyc).count() == 1
    assert core.depth_summaries(cyc, clustered=False).count() == 0
    stages = sorted((r.stage, r.feed, r.side) for r in quality.rejects(resp).collect())
    assert stages == [("align", "books_full", None), ("depth", "books_full", "ask"),
                      ("snapshot", "ticker", None)]


def test_later_answer_wins_and_failures_are_not_accepted(spark):
    good = one_cycle({"asks": [["1", "1", "1"]], "bids": [["1", "1", "1"]]})
    newer_ticker = ("ticker", body([dict(TICKER, ts=TICKER_MS + 1)]), 200)
    failed_ticker = ("ticker", body([dict(TICKER, ts=5)], code="50011"), 200)
    resp = responses_df(spark, [("A-B", 0, good + [newer_ticker, failed_ticker])])
    snaps = core.snapshots_from(core.snapshot_cycles(resp)).collect()
    assert [s.ts for s in snaps] == [TICKER_MS + 1]


def test_json_numbers(spark):
    values = ["1", "-0.5", "1e3", "01", "nan", "inf", "1d", " 1", "+1", "", None, "1.0", "1e400"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r.d, r.n) for r in df.select(json_double("v").alias("d"),
                                         json_long("v").alias("n")).collect()]
    assert got == [(1.0, 1), (-0.5, None), (1000.0, None), (None, None), (None, None),
                   (None, None), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (1.0, None), (None, None)]


def test_clock_text_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1710037800999,)], "ts long")
        r = df.select(utc_date("ts").alias("d"), utc_time("ts").alias("t")).collect()[0]
        assert (r.d, r.t) == ("2024-03-10", "02:30:00")
        inst = spark.createDataFrame([(dt.datetime(2024, 3, 10, 7, 30, 5, 900000,
                                                   tzinfo=dt.timezone.utc),)], "ts timestamp")
        far = spark.createDataFrame([(2**63 - 1,), (-2**63,), (-62_135_596_800_000,)], "ts long")
        assert [tuple(r) for r in far.select(utc_date("ts"), utc_time("ts")).collect()] == [
            (None, None), (None, None), ("0001-01-01", "00:00:00")]
        d, t = local_date_time(F.col("ts"), "America/New_York")
        r = inst.select(d.alias("d"), t.alias("t")).collect()[0]
        assert (r.d, r.t) == ("2024-03-10", "03:30:05")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
