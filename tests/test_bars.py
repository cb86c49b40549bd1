"""Price bars from candles that the test makes up."""

import datetime as dt

from depthkit.plans.bars import roll_up

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
MS = int(T0.timestamp() * 1000)
SCHEMA = ("inst_id string, cycle_ts timestamp, candle_ts long, open double, high double, low double, close double, "
          "volume double, volCcy double, volCcyQuote double, confirm string")


def test_bars_count_each_minute_once(spark):
    def candle(minute, cycle, price, confirm="1", **other):
        row = {"open": price, "high": price + 2, "low": price - 1, "close": price + 1} | other
        return ("A", T0 + dt.timedelta(minutes=cycle), MS + 60_000 * minute, *row.values(), 10.0, 20.0, 30.0, confirm)

    rows = [candle(0, 0, 5.0), candle(4, 4, 9.0, None), candle(4, 5, 8.0, "0"), candle(5, 6, 3.0), candle(5, 7, 99.0, "0"),
            candle(6, 8, 1.0, high=None), candle(-1, 9, 7.0)]
    out = {(r.length, (r.bar_ts - MS) // 60_000): tuple(r)[3:] for r in roll_up(spark.createDataFrame(rows, SCHEMA), [5, 1440]).collect()}
    assert out == {
        (5, 0): (5.0, 10.0, 4.0, 9.0, 20.0, 40.0, 60.0, 2, 1), (5, 5): (3.0, 5.0, 2.0, 4.0, 10.0, 20.0, 30.0, 1, 1),
        (5, -5): (7.0, 9.0, 6.0, 8.0, 10.0, 20.0, 30.0, 1, 1), (1440, -1440): (7.0, 9.0, 6.0, 8.0, 10.0, 20.0, 30.0, 1, 1),
        (1440, 0): (5.0, 10.0, 2.0, 4.0, 30.0, 60.0, 90.0, 3, 2)}
