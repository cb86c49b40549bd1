"""Depth statistics on small books built in the test, against worked values."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depthkit.operators import books, statistics
from depthkit.plans import core

KEYS = ("book",)
LEVEL_DDL = "book long, side string, pos long, price double, volume double, cnt long"


def levels_df(spark, books):
    rows = []
    for b, sides in books.items():
        for side, levels in sides.items():
            for pos, (p, v, c) in enumerate(levels):
                rows.append((b, side, pos, float(p), float(v), int(c)))
    return spark.createDataFrame(rows, LEVEL_DDL)


WORKED = {0: {"ask": [(101, 1, 1), (102, 1, 1), (110, 4, 2), (120, 2, 5)],
              "bid": [(100, 4, 3), (90, 2, 3), (81, 1, 1), (80, 1, 4)]}}


def test_worked_book(spark):
    out = statistics.depth_statistics(levels_df(spark, WORKED), KEYS, max_clusters=3).collect()
    assert len(out) == 1
    r = out[0]
    assert r.med_vol_ask == 1.5 and r.med_vol_bid == 1.5
    assert r.med_cnt_ask == 1.5 and r.med_cnt_bid == 3.0
    assert r.wavg_vol_ask == 110.375 and r.wavg_vol_bid == 92.625
    assert math.isclose(r.wavg_cnt_ask, 1023 / 9) and math.isclose(r.wavg_cnt_bid, 971 / 11)
    assert r.tot_vol_ask == 8.0 and r.tot_vol_bid == 8.0
    assert math.isclose(r.entropy, 2.75, abs_tol=1e-12)
    assert (r.rng_vol_ask.min, r.rng_vol_ask.max) == (110.0, 120.0)
    assert (r.rng_vol_bid.min, r.rng_vol_bid.max) == (90.0, 100.0)
    assert (r.rng_cnt_ask.min, r.rng_cnt_ask.max) == (1, 2)
    assert (r.rng_cnt_bid.min, r.rng_cnt_bid.max) == (3, 4)
    cents = [(c.price, c.vol, c.cnt) for c in r.cent_ask]
    assert cents == [(101.5, 2.0, 2.0), (110.0, 4.0, 2.0), (120.0, 2.0, 5.0)]
    centb = [(c.price, c.vol, c.cnt) for c in r.cent_bid]
    assert centb == [(80.5, 2.0, 5.0), (90.0, 2.0, 3.0), (100.0, 4.0, 3.0)]


def test_one_level_book(spark):
    book = {0: {"ask": [(8.5, 6, 4)], "bid": [(8.25, 2, 7)]}}
    r = statistics.depth_statistics(levels_df(spark, book), KEYS, max_clusters=3).collect()[0]
    assert math.isclose(r.entropy, 2 - 0.75 * math.log2(3))  # shares of 3/4 and 1/4
    assert (r.med_vol_ask, r.med_cnt_bid, r.wavg_vol_ask, r.wavg_cnt_bid) == (6.0, 7.0, 8.5, 8.25)
    assert (r.rng_vol_bid.min, r.rng_vol_bid.max) == (8.25, 8.25)
    assert (r.rng_cnt_ask.min, r.rng_cnt_ask.max) == (4, 4)
    assert [(c.price, c.vol, c.cnt) for c in r.cent_bid] == [(8.25, 2.0, 7.0)]


def test_zero_volumes_and_counts(spark):
    book = {0: {"ask": [(10, 0, 0), (11, 0, 0)], "bid": [(9, 0, 0), (8, 0, 0), (7, 0, 0)]}}
    r = statistics.depth_statistics(levels_df(spark, book), KEYS).collect()[0]
    assert r.wavg_vol_ask == 0.0 and r.entropy == 0.0 and r.wavg_cnt_bid == 0.0
    assert (r.rng_vol_ask.min, r.rng_vol_ask.max) == (10.0, 10.0)
    assert (r.rng_vol_bid.min, r.rng_vol_bid.max) == (9.0, 9.0)
    assert (r.rng_cnt_ask.min, r.rng_cnt_ask.max) == (0, 0)


def band_by_pairs(weights, fraction):
    total = sum(weights)
    if not weights or total == 0:
        return (0, 0)
    best = None
    for lo in range(len(weights)):
        for hi in range(lo, len(weights)):
            if sum(weights[lo:hi + 1]) >= fraction * total:
                cand = (hi - lo, lo, hi)
                best = cand if best is None or cand < best else best
    return (best[1], best[2])


def band_of(spark, weights, fraction=0.75):
    book = {0: {"ask": [(100 + i, w, 1) for i, w in enumerate(weights)], "bid": [(1, 1, 1)]}}
    sides = statistics.side_statistics(levels_df(spark, book), KEYS, fraction)
    r = sides.where(F.col("side") == "ask").collect()[0]
    return (r.band_l, r.band_r)


def test_band_literal_cases(spark):
    assert band_of(spark, [7, 0, 2, 9, 6]) == (0, 3)  # the last three hold 17 of 24, one too few
    assert band_of(spark, [3, 3]) == (0, 1)
    assert band_of(spark, [0, 8, 1, 1, 0]) == (1, 1)
    assert band_of(spark, [0, 0]) == (0, 0)


def test_count_band_with_gap(spark):
    # histogram [0, 5, 0, 0, 5]: five levels with count 1 and five with count 4
    levels = [(100 + i, 1, 1) for i in range(5)] + [(200 + i, 1, 4) for i in range(5)]
    book = {0: {"ask": levels, "bid": [(1, 1, 1)]}}
    r = statistics.depth_statistics(levels_df(spark, book), KEYS).collect()[0]
    assert (r.rng_cnt_ask.min, r.rng_cnt_ask.max) == (1, 4)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(0, 6), min_size=1, max_size=9), min_size=1, max_size=6),
       st.sampled_from([0.5, 0.75, 1.0]))
def test_band_matches_all_pairs(spark, sides, fraction):
    book = {b: {"ask": [(100 + i, w, 1) for i, w in enumerate(ws)], "bid": [(1, 1, 1)]}
            for b, ws in enumerate(sides)}
    got = {r.book: (r.band_l, r.band_r) for r in statistics.side_statistics(
        levels_df(spark, book), KEYS, fraction).where(F.col("side") == "ask").collect()}
    assert got == {b: band_by_pairs(ws, fraction) for b, ws in enumerate(sides)}


def test_fraction_must_be_in_unit_interval(spark):
    import pytest
    with pytest.raises(ValueError):
        statistics.side_statistics(levels_df(spark, WORKED), KEYS, 1.5)


def test_levels_stay_inside_their_book(spark):
    level = "array<struct<price:double,volume:double,cnt:bigint>>"
    book = spark.createDataFrame([(0, *[[tuple(map(float, x[:2])) + x[2:] for x in WORKED[0][side]] for side in ("ask", "bid")])],
                                 f"book long, asks_t {level}, bids_t {level}")
    out = core.summarise(book, KEYS, clustered=True, fraction=0.75, stamp=False)
    assert out.collect() == statistics.depth_statistics(levels_df(spark, WORKED), KEYS, max_clusters=3).collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in ("Window", "Sort", "Exchange", "Generate") if step in plan]


def test_numbers_of_a_side(spark):
    """Levels made up for the test: numbers out of range or of no number syntax, missing elements, and a level that is no list."""
    levels = [["1e400", "1e-400", "9223372036854775808"], ["7\n", "007", "1.0"], ["-0.5", "12.50", "9223372036854775807", "x"], ["1"], None, []]
    sides = spark.createDataFrame([(1, levels), (2, None), (3, []), (4, [["1", "2", "3"]])], "id int, side array<array<string>>")
    got = {r.id: r.s and [tuple(x) for x in r.s] for r in sides.select("id", books.typed_side("side").alias("s")).collect()}
    assert got == {1: [(None, 0.0, None, "1e-400", 3), (None, None, None, "007", 3), (-0.5, 12.5, 2**63 - 1, "12.50", 4),
                       (1.0, None, None, None, 1), (None,) * 5, (None, None, None, None, 0)],
                   2: None, 3: [], 4: [(1.0, 2.0, 3, "2", 3)]}


def test_long_numbers_decide_a_band_exactly(spark):
    """Volumes whose doubles are equal: only the texts show that the first three hold too little."""
    texts = ["0.24999999999999999999", "0.25", "0.25", "0.25000000000000000001"]
    sides = spark.createDataFrame([("ask", [["1", text, "1"] for text in texts])], "side string, raw array<array<string>>")
    r = statistics.nested_side_statistics(sides.select("side", books.typed_side("raw").alias("levels"))).collect()[0]
    assert (r.band_l, r.band_r) == (1, 3)
