"""The previous row of a key's series, across day boundaries, against brute force."""

import datetime as dt

from depthkit.operators.series import with_previous


def test_previous_row_across_days(spark):
    t0 = dt.datetime(2026, 3, 14, 23, 58)
    stamps = {
        "A": [t0, t0 + dt.timedelta(minutes=1), t0 + dt.timedelta(minutes=3),
              t0 + dt.timedelta(days=2, minutes=5), t0 + dt.timedelta(days=2, minutes=6),
              t0 + dt.timedelta(days=9)],
        "B": [t0 + dt.timedelta(hours=5)],
        "C": [t0 + dt.timedelta(days=d, hours=1) for d in range(4)],
    }
    rows = [(k, ts, float(i) if i % 3 else None) for k, tss in stamps.items()
            for i, ts in enumerate(tss)]
    df = spark.createDataFrame(rows[::-1], "k string, ts timestamp, v double")
    got = sorted(map(tuple, with_previous(df, ["k"], "ts", ["v"])
                     .select("k", "ts", "v", "prev_ts", "prev_v").collect()))

    want = []
    for k in stamps:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        for i, r in enumerate(mine):
            prev = mine[i - 1] if i else (None, None, None)
            want.append((*r, prev[1], prev[2]))
    assert got == sorted(want)
