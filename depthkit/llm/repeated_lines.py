"""Drops lines that many documents share, found in a sharded perfect-hash index of repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from depthkit.llm.tables import small_if_counted
from depthkit.llm.words import mixed
from depthkit.session import kept

#: Lines that a shard of the index holds, about, and lines that one task looks up in a copy of it.
SHARD_LINES, LOOKUPS = 1 << 16, 1 << 18


class PerfectHash:
    """Numbers the keys of a fixed set from 0 without gaps, in about three bits a key.

    On each level a key takes the place that its hash gives, if no other key wants it; the others
    go on to the next level. A key's number is the count of taken places before its own. Other keys
    get some number or -1, so the caller compares fingerprints.
    """

    def __init__(self, levels: list[bytes]):
        self.levels = [np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool) for level in levels]

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def levels_of(cls, keys: np.ndarray) -> list[bytes]:
        levels = []
        while len(keys):
            size = 8 * (len(keys) // 5 + 1)
            place = cls.places(keys, len(levels), size)
            wanted = np.bincount(place, minlength=size)
            levels.append(np.packbits(wanted == 1).tobytes())
            keys = keys[wanted[place] > 1]
        return levels

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found, rest, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for number, taken in enumerate(self.levels):
            place = self.places(keys[rest], number, len(taken))
            hit = taken[place]
            found[rest[hit]] = before + np.cumsum(taken)[place[hit]] - 1
            rest, before = rest[~hit], before + int(taken.sum())
        return found


def line_keys(text: bytes, least: int) -> Iterator[tuple[int, bytes]]:
    """Number and key of each line whose key has at least `least` characters."""
    for number, line in enumerate(text.lower().split(b"\n")):  # on bytes, lower() and strip() are ASCII only
        key = line.strip()
        if len(key) >= 4 * least or len(key) >= least and len(key.decode(errors="replace")) >= least:
            yield number, key


def as_numbers(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def hashed_lines(docs: DataFrame, least: int) -> DataFrame:
    """A row for each long enough line: its document, its number there, two independent 64-bit
    hashes of its key, and whether the document has the key for the first time."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, numbers, digests, firsts = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                seen = set()
                for number, key in line_keys(text.as_py() or b"", least):
                    digest = xxhash.xxh3_128_digest(key)
                    owners.append(row)
                    numbers.append(number)
                    digests.append(digest)
                    firsts.append(digest not in seen)
                    seen.add(digest)
            key, mark = as_numbers(digests)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(numbers, pa.int32()), pa.array(key),
                 pa.array(mark), pa.array(firsts, pa.bool_())], names=["doc_id", "line", "key", "mark", "first"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(lines, f"doc_id {kind}, line int, key long, mark long, first boolean"))


def build_shard(lines: pa.Table) -> pa.Table:
    """One row with a shard's arrays: hash levels, then by line number fingerprints, counts and last documents."""
    key = lines["key"].to_numpy().view(np.uint64)
    levels = PerfectHash.levels_of(key)
    order = np.argsort(PerfectHash(levels).numbers(key))
    return pa.table({"shard": lines["shard"][:1], "levels": pa.array([levels], pa.list_(pa.binary())),
                     **{name: pa.array([lines[name].to_numpy()[order]]) for name in ("mark", "docs", "last")}})


def drop_repeated_lines(docs: DataFrame, least_length: int = 20, least_docs: int = 3, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The documents without the lines that others repeat, and `n_lines` and `n_dropped` for each.

    A line's key is the line without ASCII white space at its ends, and with A-Z as a-z. Where a key
    of at least `least_length` characters occurs in `least_docs` documents or more, its lines stay
    only in the document with the largest id. The others lose them; the rest is joined by line ends
    again. Null text counts as empty, which is one empty line. Ids are integers. All columns of the
    input stay, but for earlier columns called n_lines or n_dropped. Rows that repeat a document
    count as documents and are treated alike.

    The index holds repeated lines only, split into shards by key. Lines go to the shard that can
    know them, and a shard that is asked much has as many copies as it takes to share the work. So
    neither a frequent line nor the index has to fit one task.
    """
    given = docs.drop("n_lines", "n_dropped")
    if given.isEmpty():
        return given.select("*", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    lines = hashed_lines(given.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
                         least_length)
    seen = Observation()
    repeated = kept(lines.observe(seen, F.count(F.lit(1)).alias("n")).groupBy("key", "mark")
                    .agg(F.sum(F.col("first").cast("long")).alias("docs"), F.max("doc_id").alias("last"))
                    .where(F.col("docs") >= least_docs))
    shards = 1 + repeated.count() // SHARD_LINES
    shard = F.pmod("key", F.lit(shards)).cast("int").alias("shard")
    repeated = repeated.select("*", shard)

    usual = seen.get["n"] // shards
    copies = small_if_counted(kept(
        repeated.groupBy("shard").agg((1 + F.floor((F.sum("docs") + usual) / LOOKUPS)).cast("int").alias("copies"))))
    index = (repeated.groupBy("shard").applyInArrow(
        build_shard, "shard int, levels array<binary>, mark array<long>, docs array<long>, last array<long>")
        .join(copies, "shard").withColumn("copy", F.explode(F.expr("sequence(0, copies - 1)"))))
    asked = (lines.select("doc_id", "line", "key", "mark", shard).join(copies, "shard")
             .select("doc_id", "line", "key", "mark", "shard",
                     F.pmod(F.xxhash64("doc_id", "line"), "copies").cast("int").alias("copy"))
             .toDF("doc_id", "line", "key", "mark", "shard", "copy"))

    def look_up(asked: pa.Table, index: pa.Table) -> pa.Table:
        if not len(asked) or not len(index):
            return asked.select(["doc_id", "line"])[:0]
        mark, count, last = (index[name].combine_chunks().values.to_numpy() for name in ("mark", "docs", "last"))
        number = PerfectHash(index["levels"][0].as_py()).numbers(asked["key"].to_numpy().view(np.uint64))
        dropped = ((number >= 0) & (mark[number] == asked["mark"].to_numpy()) & (count[number] >= least_docs)
                   & (last[number] != asked["doc_id"].to_numpy()))
        return asked.select(["doc_id", "line"]).filter(pa.array(dropped))

    dropped = (asked.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy"))
               .applyInArrow(look_up, "doc_id long, line int")
               .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))

    @F.arrow_udf("string")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        result = []
        for text, numbers in zip(texts.to_pylist(), lines.to_pylist()):
            gone = set(numbers or ())
            result.append(None if text is None else
                          "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone))
        return pa.array(result, pa.string())

    text, gone = F.coalesce(F.col(f"d.`{text_col}`"), F.lit("")), F.col("x.lines")
    shorter = without(F.when(gone.isNotNull(), text), gone)
    columns = [F.when(gone.isNull(), text).otherwise(shorter).alias(text_col) if name == text_col else F.col(f"d.`{name}`")
               for name in given.columns]
    return (given.alias("d").join(dropped.alias("x"), F.col(f"d.`{id_col}`") == F.col("x.doc_id"), "left")
            .select(*columns, F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
                    F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("long").alias("n_dropped")))
