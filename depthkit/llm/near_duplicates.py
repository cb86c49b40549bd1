"""Near-duplicate documents by weighted MinHash signatures, found through equal signature bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from depthkit.llm.tables import BROADCAST_ROWS
from depthkit.llm.words import mixed, run_hashes, slices, word_hashes
from depthkit.session import kept

#: Words of a shingle; bands of a signature and coordinates in each. Two documents with similarity s
#: share a band with probability 1 - (1 - s ** ROWS) ** BANDS: 0.998 at 0.8, 0.01 at 0.3.
SHINGLE, BANDS, ROWS = 5, 20, 6
#: Documents of a bucket, at most, that all others are compared with first.
LEADERS = 12
#: Documents with a common shingle that one task compares with as many others.
BLOCK = 2000


def shingle_units(column: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The weighted shingles of each text as units of weight one, and where each text's units start and end.

    A shingle weighs as often as it occurs; its n-th occurrence is the same unit in every text.
    A text of fewer words is one shingle, and so is a text without words.
    """
    words, bounds = word_hashes(column)
    sizes = np.diff(bounds)
    runs = run_hashes(np.append(words, np.zeros(shingle, np.uint64)), range(shingle))
    units = np.maximum(sizes - shingle + 1, 1)
    ends = np.cumsum(units)
    text = np.repeat(np.arange(len(sizes)), units)
    hashes = runs[np.minimum(np.arange(len(text)) - (ends - units)[text] + bounds[:-1][text], len(runs) - 1)]
    for i in np.flatnonzero(sizes < shingle):
        hashes[ends[i] - 1] = run_hashes(words[bounds[i]: bounds[i + 1]], range(sizes[i]))[0] if sizes[i] else 0
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    place = np.arange(len(keys))
    first = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.empty(0, bool)
    occurrence = place - np.maximum.accumulate(np.where(first, place, 0)) if len(keys) else place
    content = keys & np.uint64((1 << 40) - 1)
    return mixed(content + (occurrence.astype(np.uint64) << np.uint64(40))), np.append(0, ends)


def dart_minhash(units: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures of `size` coordinates; two texts agree in one with probability of their weighted Jaccard
    similarity.

    In each round every unit of weight throws one dart, which hits a random coordinate at a random
    time. A unit's darts depend on the unit alone. The earliest dart of a coordinate is kept, so the
    same dart wins in two texts exactly if the winner of both together lies in what they share. Each
    text throws about size * (ln size + 2) darts at first, then further rounds while a coordinate
    has none, so the work follows the text's weight and not its product with `size`.
    """
    texts, nothing = len(bounds) - 1, np.uint64(2**64 - 1)
    signature = np.full(texts * size, nothing, np.uint64)
    weight = np.diff(bounds)
    rounds = np.maximum(1, -(-int(size * (np.log(size) + 2)) // np.maximum(weight, 1)))
    thrown, open_texts = np.zeros(texts, np.int64), np.arange(texts)
    while len(open_texts):
        for step in range(int(rounds[open_texts].max())):
            now = open_texts[rounds[open_texts] > step]
            owner = np.repeat(now, weight[now])
            place = np.arange(len(owner)) - np.repeat(np.cumsum(weight[now]) - weight[now], weight[now])
            turn = (thrown[owner] + step).astype(np.uint64)
            dart = mixed(units[bounds[owner] + place] + turn * np.uint64(0x9E3779B97F4A7C15))
            time = (turn << np.uint64(44)) | (dart >> np.uint64(20))
            np.minimum.at(signature, owner * size + ((dart & np.uint64(0xFFFFF)) % np.uint64(size)).astype(np.int64), time)
        thrown[open_texts] += rounds[open_texts]
        open_texts = open_texts[(signature.reshape(-1, size)[open_texts] == nothing).any(axis=1)]
    return signature.reshape(-1, size)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document a hash of its whole content, and one for each band of its signature."""
    for whole in batches:
        for batch in slices(whole):
            units, bounds = shingle_units(batch.column(1))
            content = np.add.reduceat(units, bounds[:-1])
            coordinates = dart_minhash(units, bounds, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), coordinates.shape[:2]).copy()
            for row in range(ROWS):
                bands = mixed(bands * np.uint64(31) + coordinates[:, :, row])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(content.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * BANDS,
                                         bands.reshape(-1).view(np.int64))], names=["doc_id", "content", "bands"])


def unit_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its units of weight, as 32-bit numbers."""
    for whole in batches:
        for batch in slices(whole):
            units, bounds = shingle_units(batch.column(1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.ListArray.from_arrays(bounds.astype(np.int32), (units >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                names=["doc_id", "units"])


def connected(edges: DataFrame) -> DataFrame:
    """The least member (`root`) of each node's component, for edges (a, b); roots have no row.

    Alternates two steps that hang neighbours to the least node near them, until nothing changes.
    No step gathers a node's neighbours in one place, and no links reach the driver. Edges point from
    the greater node to the lesser, so a node's least neighbour is among those it points to. While there
    are few edges, the least neighbours are broadcast, which spares most of the shuffles.
    """
    def settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
        seen = Observation()
        edges = kept(edges.where("a <> b").distinct().observe(
            seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")))
        return edges, (seen.get["n"], seen.get["digest"])

    edges, now = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while now != before:
        before = now
        small = F.broadcast if now[0] <= BROADCAST_ROWS else lambda df: df
        least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        wide = edges.join(small(least), "b", "left").select("a", F.coalesce("m", "b").alias("b"))
        near = wide.join(small(wide.groupBy("a").agg(F.min("b").alias("m"))), "a")
        edges, now = settled(near.select(F.inline(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole sets of units reach the similarity."""
    shared = F.size(F.array_intersect("x.units", "y.units"))
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(sets.alias("y"), F.col("b") == F.col("y.doc_id"))
            .select("a", "b", shared.alias("shared"), (F.size("x.units") + F.size("y.units")).alias("total"))
            .where(F.col("shared") >= similarity * (F.col("total") - F.col("shared"))).select("a", "b"))


def pairs_between_classes(sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of documents with different `root` that can reach the similarity.

    An exact set-similarity join. All units are put in one order: first those of a single class, which
    no wanted pair shares, then the others from rare to common. `rest` is how many units of a document
    stand from a place on. The first common unit of a similar pair has enough of both documents'
    units after it, so only the first units of each document are joined. Pages of one template
    share the last ones, and don't meet. A unit's documents are compared in blocks, and those of
    its largest class never with one another.
    """
    members = sets.groupBy("root").agg(F.count("*").alias("members"))
    units = sets.join(members, "root").select(
        "doc_id", "root", "members", F.size("units").alias("n"), F.explode("units").alias("unit"))
    met = (units.groupBy("unit").agg(F.count("*").alias("docs"), F.max_by("root", "members").alias("main"),
                                     F.min("root").alias("low"), F.max("root").alias("high"))
           .where("low <> high").select("unit", "docs", "main"))
    first = F.greatest(F.size("listed") - F.ceil(similarity * F.col("n") - 1e-6) + 1, F.lit(0)).cast("int")
    places = kept(units.join(met, "unit").groupBy("doc_id", "root", "n")
                  .agg(F.array_sort(F.collect_list(F.struct("docs", "unit", (F.col("root") == F.col("main")).alias("main"))))
                       .alias("listed"))
                  .select("doc_id", "root", "n", F.size("listed").alias("all"), F.posexplode(F.slice("listed", F.lit(1), first)))
                  .select("doc_id", "root", "n", (F.col("all") - F.col("pos")).alias("rest"), "col.*"))

    blocks = F.ceil(F.col("docs") / BLOCK)
    own, each = F.pmod(F.xxhash64("doc_id"), blocks), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    shorter = (places.where(F.col("rest") >= 2 * similarity / (1 + similarity) * F.col("n") - 1e-6)
               .select("unit", "main", F.struct("n", "doc_id", "root", "rest").alias("x"), own.alias("x_block"), each.alias("y_block"))
               .withColumn("y_main", F.explode(F.when(F.col("main"), F.array(F.lit(False)))
                                               .otherwise(F.array(F.lit(False), F.lit(True))))).drop("main"))
    longer = places.select("unit", F.col("main").alias("y_main"), F.struct("n", "doc_id", "root", "rest").alias("y"),
                           own.alias("y_block"), each.alias("x_block"))
    needed = similarity / (1 + similarity) * (F.col("x.n") + F.col("y.n")) - 1e-6
    return (shorter.join(longer, ["unit", "x_block", "y_block", "y_main"])
            .where((F.col("x.root") != F.col("y.root")) & (F.least("x.rest", "y.rest") >= needed)
                   & (F.struct("x.n", "x.doc_id") < F.struct("y.n", "y.doc_id")))
            .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct())


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The class of each document: `class_id` is the least id of the documents it is linked with.

    Two documents are linked if the weighted Jaccard similarity of their five-word shingles is at
    least `similarity`; a shingle weighs as often as it occurs. Classes are the chains of links.
    Documents that share a signature band are candidates, and each link is checked on the whole
    shingle sets. Texts with equal content go into one class at once and count as one from there.
    In a band's bucket every document is first compared with up to LEADERS others, the same for all,
    which joins most copies. Where documents of a bucket were not compared and are in different
    classes still, an exact join over their shingles finds all links that are left.

    Null text counts as empty. Texts without words are equal to one another. Texts under five words
    are one shingle. Repeated rows give a row each. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    prints = kept(texts.mapInArrow(signatures, f"doc_id {kind}, content long, bands array<long>"))
    firsts = prints.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    members = kept(prints.join(firsts, ["content", "doc_id"], "left_semi").dropDuplicates(["content"])
                   .select("doc_id", F.explode("bands").alias("band")))
    met = members.groupBy("band").count().where("count > 1").select("band")
    members = kept(members.join(met, "band", "left_semi"))  # most buckets hold one document

    orders = [F.min(F.struct(F.xxhash64("doc_id", F.lit(i)).alias("order"), F.col("doc_id"))).alias(f"leader{i}")
              for i in range(LEADERS)]
    leaders = kept(members.groupBy("band").agg(F.count("*").alias("n"), *orders).select(
        "band", "n", F.array_distinct(F.array(*(f"leader{i}.doc_id" for i in range(LEADERS)))).alias("leaders")))
    pairs = kept(members.join(leaders, "band")
                 .select("doc_id", F.explode("leaders").alias("leader"))
                 .where("doc_id <> leader")
                 .select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b"))
                 .distinct())

    def sets_of(ids: DataFrame) -> DataFrame:
        return (texts.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                .mapInArrow(unit_sets, f"doc_id {kind}, units array<int>"))

    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    roots = connected(linked(pairs, sets_of(needed), similarity))

    unchecked = leaders.where(F.col("n") - F.size("leaders") > 1).select("band")
    rest = (members.join(unchecked, "band", "left_semi").join(roots, F.col("doc_id") == F.col("node"), "left")
            .select("band", "doc_id", F.coalesce("root", "doc_id").alias("root")))
    apart = rest.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    rest = kept(rest.join(apart, "band", "left_semi").select("doc_id", "root").distinct())
    if not rest.isEmpty():
        sets = kept(sets_of(rest).join(rest, "doc_id").select("doc_id", "root", F.array_distinct("units").alias("units")))
        more = linked(pairs_between_classes(sets, similarity), sets, similarity)
        roots = connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    classes = firsts.join(roots, firsts["doc_id"] == roots["node"], "left").select(
        "content", F.coalesce("root", "doc_id").alias("class_id"))
    return prints.select("doc_id", "content").join(classes, "content").select("doc_id", "class_id")
