"""Strict reading of texts that should hold one JSON value and nothing else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Neither single-quoted strings nor NaN and Infinity are JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_value(text: Column, kind: str) -> Column:
    """The value if the text is exactly one of `kind`. A parser stops after the first value; as the
    element of a list, it has to read what follows too."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", STRICT_JSON)
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def whole_object(text: Column, fields: str) -> Column:
    """The named fields of a text that is one JSON object; null for any other text."""
    return F.when(text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$"), _only_value(text, f"struct<{fields}>"))


def whole_list(text: Column) -> Column:
    """The elements' JSON texts of a text that is one JSON list; null for any other text."""
    return F.when(text.rlike(r"^\s*\[") & text.rlike(r"\]\s*$"), _only_value(text, "array<string>"))
