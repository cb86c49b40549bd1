"""Conversion of JSON wire values to numbers.

Exchange bodies carry numbers either quoted ("43136.5") or bare (43136.5).
Bodies are parsed with string leaves, so both arrive here as text. A value
converts only when the text is in JSON number syntax; Spark's own casts would
also accept "nan", "inf", "1d", " 1" or "+1", which the feed never means as
numbers. Doubles must also be finite, and an integer field needs an integer
literal ("1.0" is not whole).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number grammar (RFC 8259): optional minus, no leading zeros,
# optional fraction and exponent. `$` would also allow a line end after the number.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
JSON_INTEGER = r"^-?(0|[1-9][0-9]*)\z"

# Texts of up to this many characters have at most 15 digits, and no two such numbers share a double.
DOUBLE_DIGITS = 15
# Whole-number weights keep the ratios of longer numbers, down to this many digits below the largest.
WEIGHT_DIGITS = 26

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_double(c) -> Column:
    """Finite double from JSON number text, else null."""
    c = _col(c)
    d = F.when(c.rlike(JSON_NUMBER), c.try_cast("double"))
    return F.when(d.between(-1.7976931348623157e308, 1.7976931348623157e308), d)


def json_long(c) -> Column:
    """Bigint from an integer literal that fits in 64 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(JSON_INTEGER), c.try_cast("bigint"))


def is_bad_double(c) -> Column:
    """True when a wire value is missing or does not convert to a finite double."""
    return json_double(c).isNull()
