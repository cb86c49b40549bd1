"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df_rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df_rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9):
    cols = list(expected.columns)
    got = rows_of([r.asDict() for r in spark_df.select(*cols).collect()], cols)
    exp = rows_of(expected.to_dict("records"), cols)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e, rel), f"{g} != {e}"
