"""Date and time-of-day text that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
# 0001-01-01 and the last millisecond of 9999-12-31: other instants have no four-digit year.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_calendar(ts_ms) -> Column:
    """Epoch milliseconds of the years 1 to 9999; null for any other instant."""
    ts_ms = _col(ts_ms)
    return F.when(ts_ms.between(_FIRST_MS, _LAST_MS), ts_ms)


def utc_date(ts_ms) -> Column:
    """'YYYY-MM-DD' of an epoch-millisecond instant, in UTC; null outside the calendar."""
    ts_ms = in_calendar(ts_ms)
    return F.date_from_unix_date(F.floor(ts_ms / F.lit(_MS_PER_DAY)).cast("int")).cast("string")


def utc_time(ts_ms) -> Column:
    """'HH:MM:SS' of an epoch-millisecond instant, in UTC; milliseconds dropped; null outside
    the calendar."""
    ts_ms = in_calendar(ts_ms)
    sec_of_day = F.floor(F.pmod(ts_ms, F.lit(_MS_PER_DAY)) / 1000).cast("int")
    return F.when(sec_of_day.isNotNull(), F.format_string(
        "%02d:%02d:%02d", (sec_of_day / 3600).cast("int"), ((sec_of_day % 3600) / 60).cast("int"),
        sec_of_day % 60))


def utc_wall_clock(ts) -> Column:
    """A TIMESTAMP as a zoneless UTC wall-clock value, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_date_time(ts, zone: str) -> tuple[Column, Column]:
    """('YYYY-MM-DD', 'HH:MM:SS') of a TIMESTAMP as wall-clock time in `zone`."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))
    text = local.cast("string")
    return F.substring(text, 1, 10), F.substring(text, 12, 8)
