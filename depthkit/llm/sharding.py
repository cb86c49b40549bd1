"""Splits documents into shards of near-equal bytes that never separate equal texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthkit.llm.tables import BROADCAST_ROWS
from depthkit.session import kept

#: Equal texts share a cell. There are so many cells that one holds few groups, or a tiny share of all.
CELL_BITS = 17
#: Rows that are numbered together, about.
LANE_ROWS = 20_000


def cuts_at(capacity: int, ends: np.ndarray, shards: int) -> np.ndarray | None:
    """Fills shard after shard up to `capacity` with the next groups; None if groups are left over.

    `ends` holds the running total of the group sizes. Returns how many groups end before each cut.
    """
    cuts, filled = [], 0
    for _ in range(shards):
        cuts.append(int(np.searchsorted(ends, filled + capacity, side="right")))
        filled = int(ends[cuts[-1] - 1]) if cuts[-1] else 0
    return np.array(cuts) if cuts[-1] == len(ends) else None


def least_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest shard size for which the ordered groups fit into `shards` runs."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if cuts_at(middle, ends, shards) is not None else (middle + 1, high)
    return low


def even_cuts(capacity: int, ends: np.ndarray, shards: int) -> np.ndarray:
    """Cuts within a feasible capacity, each as near to an even share of what is left as it allows.

    Filling every shard to the brim would leave the last one short.
    """
    edges, fits = np.append(0, ends), [len(ends)]  # fits[k]: the first group from which k shards hold the rest
    for _ in range(shards - 1):
        fits.append(int(np.searchsorted(edges, edges[fits[-1]] - capacity)))
    cuts = [0]
    for left in range(shards - 1, 0, -1):
        filled = edges[cuts[-1]]
        share = filled + (edges[-1] - filled) / (left + 1)
        near = int(np.searchsorted(edges, share))
        near -= near > 0 and share - edges[near - 1] < edges[near] - share
        full = int(np.searchsorted(edges, filled + capacity, side="right")) - 1
        cuts.append(min(max(near, fits[left]), full))
    return np.array([*cuts[1:], len(ends)])


def shard_by_bytes(docs: DataFrame, shards: int = 40, overhead: int = 16, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Each document's `shard` (0 to shards - 1) and `slot`, gapless from 0 in its shard.

    A document weighs the UTF-8 bytes of its text plus `overhead`; null text counts as empty.
    Equal texts always share a shard, so a text that fills more than a shard's share makes that
    shard the largest. Texts are ordered by their hash, and the largest shard is as small as that
    order allows. Repeated rows get slots of their own. An empty table gives no rows, and other
    columns are ignored.

    Only the sizes of hash cells reach the driver, at most 2 ** CELL_BITS of them. Slots are
    numbered in lanes, drawn by the document's id, so that a large shard is numbered by many tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = kept(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell")))
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("cell").toPandas()
    if cells.empty:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    sizes = cells["size"].to_numpy()
    cuts = even_cuts(least_capacity(sizes, shards), np.cumsum(sizes), shards)
    shard = np.searchsorted(cuts, np.arange(len(cells)), side="right")
    placed = docs.sparkSession.createDataFrame(pa.table({
        "cell": pa.array(cells["cell"], pa.int32()), "shard": pa.array(shard, pa.int32())}))

    lanes = 1 + int(cells["n"].sum()) // LANE_ROWS
    rows = rows.join(F.broadcast(placed), "cell").withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(lanes)))
    earlier = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("shard", "lane").agg(F.count("*").alias("n"))
              .select("shard", "lane", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    if lanes * shards <= BROADCAST_ROWS:
        before = F.broadcast(before)
    in_lane = Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("number", F.row_number().over(in_lane)).join(before, ["shard", "lane"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot")))
