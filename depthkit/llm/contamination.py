"""Finds benchmark passages in documents by spaced-seed hashes, also where words were replaced."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthkit.llm.tables import small_if_counted
from depthkit.llm.words import run_hashes, slices, word_hashes
from depthkit.session import kept

#: Word positions that each seed compares; it ignores those between. So a seed can hit although
#: every third, fourth or fifth word differs.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 1, 2, 4, 5, 6), (0, 1, 2, 3, 5, 6), (0, 1, 2, 3, 4, 5))
#: Seeds up to which the benchmark's are sent to every executor, 8 bytes each.
MOST_SENT = 4_000_000
#: What a differing word takes away when an equal one adds 1. A sum from 0 on means 80 % equal words.
DIFFERENT = 4


def seeds(batches: Iterator[pa.RecordBatch], known: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The seeds of each text and the words where they begin; with `known` only those."""
    if known is not None:
        table = np.zeros(1 << 22, bool)
        table[known & np.uint64(len(table) - 1)] = True
    for batch in (part for whole in batches for part in slices(whole)):
        words, bounds = word_hashes(batch.column(1))
        for number, mask in enumerate(MASKS):
            hashes = run_hashes(words, mask) + np.uint64(number)
            if known is None:
                place = np.arange(len(hashes))
            else:
                place = np.flatnonzero(table[hashes & np.uint64(len(table) - 1)])
                place = place[np.isin(hashes[place], known)]
            text = np.searchsorted(bounds, place, side="right") - 1
            inside = place + mask[-1] < bounds[text + 1]
            place, text = place[inside], text[inside]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array((place - bounds[text]).astype(np.int32)),
                 pa.array(hashes[place].view(np.int64))], names=["id", "word", "seed"])


def longest_overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """For a text and an item laid over it from word `shift` on: first word in the text, words, and
    equal words of the longest run that starts and ends with equal words and has 80 % of them."""
    low, high = max(0, -shift), min(len(item), len(words) - shift)
    equal = item[low:high] == words[low + shift: high + shift]
    score = np.append(0, np.cumsum(np.where(equal, 1, -DIFFERENT)))
    starts = np.searchsorted(-np.minimum.accumulate(score), -score)  # the first from where a run may reach here
    end = int(np.argmax(np.arange(len(score)) - starts))
    same = starts[end] + np.flatnonzero(equal[starts[end]: end])
    return (int(same[0]) + low + shift, int(same[-1] - same[0]) + 1, len(same)) if len(same) else (0, 0, 0)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Each document and benchmark item that share a passage, with the longest overlap.

    An overlap is a run of aligned words with `first_word` in the document, `n_words`, and `n_equal`
    equal words, at least 80 % of them. It counts from `least_words` equal words on, or from 80 % of
    an item that is shorter than that. Words are parted by white space, and A-Z count as a-z. Items
    of fewer words than a seed compares can't be found. Null and empty texts match nothing. Items
    and documents that are repeated give one row for each pair of ids. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    id_kind, item_kind = (table.schema["id"].dataType.simpleString() for table in (docs, items))

    wanted = kept(items.mapInArrow(seeds, f"id {item_kind}, word int, seed long").distinct())
    distinct = wanted.select("seed").distinct()
    known = None
    if distinct.limit(MOST_SENT + 1).count() <= MOST_SENT:
        known = docs.sparkSession.sparkContext.broadcast(
            np.sort(distinct.toPandas()["seed"].to_numpy(np.int64).view(np.uint64)))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return seeds(batches, known and known.value)

    wanted = small_if_counted(wanted.select(F.col("id").alias("item_id"), F.col("word").alias("item_word"), "seed"))
    shifts = (docs.mapInArrow(hits, f"id {id_kind}, word int, seed long").join(wanted, "seed")
              .groupBy("id", "item_id").agg(F.collect_set(F.col("word") - F.col("item_word")).alias("shifts")))

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words, bounds = word_hashes(batch.column(1))
            item_words, item_bounds = word_hashes(batch.column(3))
            rows, found = [], []
            for row, candidates in enumerate(batch.column(4).to_pylist()):
                text = words[bounds[row]: bounds[row + 1]]
                item = item_words[item_bounds[row]: item_bounds[row + 1]]
                best = max((longest_overlap(text, item, shift) for shift in candidates), key=lambda x: (x[2], -x[0]))
                if best[2] >= min(least_words, 0.8 * len(item)):
                    rows.append(row)
                    found.append(best)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(2).take(rows),
                 *(pa.array([x[i] for x in found], pa.int64()) for i in range(3))],
                names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])

    texts = items.select(F.col("id").alias("item_id"), F.coalesce("text", F.lit("")).alias("item_text"))
    return (docs.join(shifts, "id").join(texts, "item_id").select("id", "text", "item_id", "item_text", "shifts")
            .mapInArrow(overlaps, f"doc_id {id_kind}, item_id {item_kind}, first_word long, n_words long, n_equal long")
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("n_equal", "n_words", "first_word")).alias("best"))
            .select("doc_id", "item_id", "best.first_word", "best.n_words", "best.n_equal"))
