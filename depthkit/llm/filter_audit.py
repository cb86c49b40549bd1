"""What each of several document filters removes, in every order in which they could run.

A document is described by the set of filters that it fails. From the number of documents with each
such set follows what any group of filters removes together, and from that all else: what a filter
adds after others, and its fair share of the total (its Shapley value).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
#: A: short; B: repetitive; C: many capitals; D: has symbols; E: text of an earlier document.
FILTERS = "ABCDE"
COUNTS = ("n", "good", "toxic")
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def bits(conditions: list[Column]) -> Column:
    """The conditions that hold, as a sum of 1, 2, 4 and so on."""
    return sum((condition.cast("int") * F.lit(1 << i) for i, condition in enumerate(conditions)), F.lit(0))


def failed_by_text(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Each document's part, a digest of its text, and which of the filters A to D it fails."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = texts.withColumn("words", F.array_remove(F.split("text", WHITE), ""))
    n_words, n_distinct = F.size("words"), F.size(F.array_distinct("words"))
    return words.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), bits([
        n_words < 100, 100 * n_distinct < 80 * n_words,
        100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 10 * F.length("text"),
        F.col("text").rlike("[#$%&*|]")]).alias("failed"))


def failure_patterns(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     part_col: str = "lang") -> DataFrame:
    """How many documents of each part fail exactly the filters `failed`, and how many of them are good or toxic.

    A text that very many documents share is counted ahead of each shuffle, so it never meets in one task.
    """
    marks = labels.groupBy(F.col("doc_id")).agg(F.bool_or(F.col("quality") == 1).alias("good"),
                                                F.bool_or(F.col("toxic") == 1).alias("toxic"))
    kind = ["digest", "part", "failed", "good", "toxic"]
    same = (failed_by_text(docs, id_col, text_col, part_col).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
            .groupBy("doc_id", *kind).agg(F.count("*").alias("n"))  # rows that repeat an id count as equally early
            .groupBy(kind)
            .agg(F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"), F.sum("n").alias("n")))
    earliest = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    same = same.withColumn("n_first", F.when(earliest, F.col("n_first")).otherwise(0))
    split = F.array(F.struct("failed", F.col("n_first").alias("n")),
                    F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("n_first")).alias("n")))
    return (same.select("part", "good", "toxic", F.inline(split)).where("n > 0").groupBy("part", "failed")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good").cast("int")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic").cast("int")).alias("toxic")))


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The exact solution of a square system of linear equations."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(len(rows)):
            if j != i and rows[j][i]:
                rows[j] = [x - rows[j][i] * y for x, y in zip(rows[j], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int], n: int) -> list[Fraction]:
    """Each filter's share of all removals, from what every group of the n filters removes.

    The shares are the additive model that fits the groups best by least squares, with the Shapley
    kernel as weights and the shares' sum fixed to what all filters remove.
    """
    full = (1 << n) - 1
    weights = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, full)}
    normal = [[sum(w for s, w in weights.items() if s >> i & s >> j & 1) for j in range(n)] + [Fraction(1)] for i in range(n)]
    right = [sum(w * removed[s] for s, w in weights.items() if s >> i & 1) for i in range(n)]
    return solve([*normal, [Fraction(1)] * n + [Fraction(0)]], [*right, Fraction(removed[full])])[:n]


def audit_part(part: str, patterns: list[dict]) -> Iterator[tuple]:
    """A row for each order of the filters and each step, from the failure patterns of a part."""
    n = len(FILTERS)
    full = (1 << n) - 1
    total = sum(p["n"] for p in patterns)
    removed, good, toxic = ([sum(p[c] for p in patterns if p["failed"] & s) for s in range(full + 1)] for c in COUNTS)
    shares = [int(share * factorial(n)) for share in shapley_values(removed, n)]
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield (part, "".join(FILTERS[j] for j in order), step, total - removed[after], here, removed[1 << i] - here,
                   removed[full] - removed[full ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i])
            before = after


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """For each part of the documents, order of the filters and step: what the step's filter does there.

    `kept` documents are left after the step, `removed` ones fall in it, and `redundant` ones fail its
    filter but fell earlier. `unique_fails` fail no other filter. `good_lost` and `toxic_lost` count
    the removed ones with these labels. `shapley` sums the filter's removals over all orders.

    Null text counts as empty, and a null part as ''. Filter E compares with all documents, of any
    part. Rows that repeat an id and text are counted each, and none fails E because of another.
    Ids without labels are neither good nor toxic. Without documents there are no rows, and other
    columns are ignored.
    """
    patterns = failure_patterns(docs, labels, id_col, text_col, part_col)
    parts = patterns.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("patterns"))  # 32 at most

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in AUDIT.split(", ")]
        for batch in batches:
            for part, found in zip(batch["part"], batch["patterns"]):
                yield pd.DataFrame(audit_part(part, list(found)), columns=names)

    return parts.mapInPandas(audit, AUDIT)
