"""Draws documents that resemble a target text, by importance weights over hashed words and word pairs."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthkit.llm.licenses import WITHIN
from depthkit.session import kept

BUCKETS = 10_000
#: Keys that part the remaining range in each round of the selection.
PIVOTS = 24
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bucket(feature: Column) -> Column:
    return (F.crc32(feature.cast("binary")) % BUCKETS).cast("short")


def hashed_features(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds `n_words`, and `buckets`: a number below BUCKETS for each word and pair of neighbouring words.

    Only A-Z are taken as small letters; null text has no words.
    """
    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WITHIN + "+"), F.lit(0))
    plain = F.transform(words, lambda w: F.when(F.length(w) == F.octet_length(w), F.lower(w))
                        .otherwise(F.translate(w, CAPITALS, SMALL)))
    rows = rows.withColumn("words", plain)
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: bucket(F.concat(a, F.lit(" "), b)))
    return (rows.withColumn("n_words", F.size("words"))
            .withColumn("buckets", F.concat(F.transform("words", bucket), F.array_compact(pairs))).drop("words"))


def bucket_counts(rows: DataFrame) -> list[int]:
    """How many features fall in each bucket."""
    counts = dict(rows.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect())
    return [counts.get(i, 0) for i in range(BUCKETS)]


def gains(source: list[int], target: list[int]) -> list[int]:
    """How much likelier each bucket is in the target than in the source: a smoothed log ratio, in thousandths."""
    all_source, all_target = float(sum(source) + BUCKETS), float(sum(target) + BUCKETS)
    return [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source, target)]


def kth_key(rows: DataFrame, k: int) -> tuple:
    """The k-th of the keys (`place`, `doc_id`), in ascending order, without sorting the rows.

    Each round draws random keys of the range that is left, and counts exactly how many rows lie
    before, on and after each. So the range shrinks about PIVOTS-fold in a round.
    """
    def key(pivot) -> Column:
        return F.struct(F.lit(pivot["place"]).alias("place"), F.lit(pivot["doc_id"]).alias("doc_id"))

    own = F.struct("place", "doc_id")
    left, number = rows, 0
    while True:
        number += 1
        drawn = left.orderBy(F.xxhash64("place", "doc_id", F.lit(number))).limit(PIVOTS).distinct()
        pivots = drawn.orderBy("place", "doc_id").collect()
        counts = left.agg(*(F.count_if(own < key(p)) for p in pivots), *(F.count_if(own == key(p)) for p in pivots)).first()
        before, on = counts[: len(pivots)], counts[len(pivots):]
        i = next((i for i in range(len(pivots)) if before[i] + on[i] >= k), len(pivots))
        if i < len(pivots) and before[i] < k:
            return pivots[i]["place"], pivots[i]["doc_id"]
        if i < len(pivots):
            left = left.where(own < key(pivots[i]))
        if i:
            left = left.where(own > key(pivots[i - 1]))
            k -= before[i - 1] + on[i - 1]


def ranked(rows: DataFrame) -> DataFrame:
    """Adds `rank`, from 1, by `place` and `doc_id`; each task numbers a range of them."""
    sorted_rows = kept(rows.orderBy("place", "doc_id").withColumn("number", F.monotonically_increasing_id()))
    part = F.shiftright("number", 33).alias("part")
    sizes, starts, total = sorted_rows.groupBy(part).count().orderBy("part").collect(), [], 0  # a row for each task
    for row in sizes:
        starts.append((row["part"], total))
        total += row["count"]
    starts = rows.sparkSession.createDataFrame(starts, "part long, before long")
    within = F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    return (sorted_rows.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("rank", F.col("before") + within + 1).drop("part", "before", "number"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Draws `percent` of the documents with `least_words` or more, without replacement, by importance.

    Returns for every document `n_features`, its `weight` (the mean gain of its features, 0 without
    any), its `score` (the weight with Gumbel noise from its id) and, if drawn, its `rank` from 1.
    The highest scores are drawn, ties by the smaller id. Null text has no words. Rows that repeat
    an id and text are drawn each. An empty target is a uniform one. No documents give no rows, and
    other columns are ignored.
    """
    rows = kept(hashed_features(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).drop("text"))
    wanted = bucket_counts(hashed_features(target.select(F.col(target_col).alias("text"))))
    table = F.from_json(F.lit(json.dumps(gains(bucket_counts(rows), wanted))), "array<bigint>")

    n = F.size("buckets").cast("long")
    total = F.aggregate(F.transform("buckets", lambda b: F.get(table, b.cast("int"))), F.lit(0).cast("long"), lambda a, b: a + b)
    rows = rows.select("doc_id", n.alias("n_features"), "n_words", total.alias("total"))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    weight = F.when(F.col("n_features") > 0, F.expr("(total - pmod(total, n_features)) div n_features")).otherwise(0)
    scored = kept(rows.withColumn("weight", weight.cast("long")).withColumn("score", F.col("weight") + noise)
                  .select("doc_id", "n_features", "weight", "score", (-F.col("score")).alias("place"),
                          (F.col("n_words") >= least_words).alias("eligible")))

    columns = ["doc_id", "n_features", "weight", "score"]
    able = scored.where("eligible")
    k = percent * able.count() // 100
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    place, doc_id = kth_key(able, k)
    wins = F.col("eligible") & (F.struct("place", "doc_id") <= F.struct(F.lit(place).alias("place"), F.lit(doc_id).alias("doc_id")))
    winners = ranked(scored.where(wins)).select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))
    return scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank")).unionByName(winners)
