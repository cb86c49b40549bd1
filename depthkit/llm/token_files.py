"""Token-id files: documents in order, their ids in bit-packed blocks with patched outliers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthkit.llm.tokens import read_tokenizer, words_of
from depthkit.llm.words import slices

#: Ids in a block. An outlier's place in its block fits a byte.
BLOCK = 256
#: Share of a block's ids that the chosen width holds; the rest may go to the exception list.
SHARE = 0.9
#: Ids in a segment, about; it ends with a document. Blocks packed at once.
SEGMENT, AT_ONCE = 1 << 18, 1 << 10

HEAD = np.dtype([("start", "<u4"), ("least", "<u4"), ("width", "u1"), ("outliers", "u1")])


def pack_blocks(ids: np.ndarray) -> bytes:
    """Ids as blocks of BLOCK ids, the last filled up with its last id. All numbers are little-endian.

    First the number of ids and the index: for each block, where its bits start, its least id, the
    width in bits of what exceeds it, and how many outliers need more bits. Then follow the packed
    bits of all blocks, the places of all outliers in their blocks, and the outliers' whole ids.
    """
    blocks = -(-len(ids) // BLOCK)
    table = np.pad(ids.astype("<u4"), (0, blocks * BLOCK - len(ids)), mode="edge" if len(ids) else "constant")
    head = np.zeros(blocks, HEAD)
    packed: list[bytes] = [b""] * blocks
    places, values = [], []
    for first in range(0, blocks, AT_ONCE):
        part = table[first * BLOCK: (first + AT_ONCE) * BLOCK].reshape(-1, BLOCK)
        least = part.min(axis=1)
        above = part - least[:, None]
        usual = np.partition(above, int(SHARE * (BLOCK - 1)), axis=1)[:, int(SHARE * (BLOCK - 1))]
        width = np.frexp(usual.astype(float))[1].astype("u1")
        outlier = above >> width[:, None] > 0
        bits = np.unpackbits(above.view("u1").reshape(len(part), BLOCK, 4), axis=2, bitorder="little")
        for w in np.unique(width):
            chosen = np.flatnonzero(width == w)
            lines = np.packbits(bits[chosen, :, :w].reshape(len(chosen), -1), axis=1, bitorder="little")
            for i, line in zip(chosen.tolist(), lines):
                packed[first + i] = line.tobytes()
        places.append(np.nonzero(outlier)[1].astype("u1"))
        values.append(part[outlier])
        rows = head[first: first + AT_ONCE]
        rows["least"], rows["width"], rows["outliers"] = least, width, outlier.sum(axis=1)
    head["start"] = np.cumsum([0, *map(len, packed)])[:-1]
    return b"".join([len(ids).to_bytes(4, "little"), head.tobytes(), *packed,
                     *(x.tobytes() for x in places), *(x.tobytes() for x in values)])


def unpack_blocks(data: bytes) -> np.ndarray:
    """The ids that `pack_blocks` wrote."""
    count = int.from_bytes(data[:4], "little")
    blocks = -(-count // BLOCK)
    head = np.frombuffer(data, HEAD, blocks, 4)
    body = np.frombuffer(data, "u1", offset=4 + head.nbytes)
    ids = np.empty((blocks, BLOCK), "<u4")
    for w in np.unique(head["width"]):
        same = np.flatnonzero(head["width"] == w)
        for first in range(0, len(same), AT_ONCE):
            chosen = same[first: first + AT_ONCE]
            packed = body[head["start"][chosen][:, None].astype(np.int64) + np.arange(BLOCK * int(w) // 8)]
            bits = np.zeros((len(chosen), BLOCK, 32), "u1")
            bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(chosen), BLOCK, int(w))
            above = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
            ids[chosen] = above + head["least"][chosen][:, None]
    outliers = int(head["outliers"].sum())
    if outliers:
        places, values = body[-5 * outliers: -4 * outliers], body[-4 * outliers:].view("<u4")
        ids[np.repeat(np.arange(blocks), head["outliers"]), places] = values
    return ids.reshape(-1)[:count]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes every document's ids, in ascending order of `id_col`, to a new folder.

    A row of the Parquet files there is a segment: `part` and `segment` give the order, `before`
    the ids of that part before it, `doc_ids` and `doc_tokens` its documents, and `blocks` their
    ids as `pack_blocks` lays them out. Each document ends with `end_id`; null text counts as
    empty. Repeated rows are written as often as they occur, and other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    end = int(end_id).to_bytes(4, "little")
    names = ["part", "segment", "before", "n_tokens", "doc_ids", "doc_tokens", "blocks"]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = words_of(definition.value), TaskContext.get().partitionId()
        number, before, doc_ids, texts, held = 0, 0, [], [], 0

        def segment() -> pa.RecordBatch:
            row = (part, number, before, held, doc_ids, [len(ids) // 4 for ids in texts],
                   pack_blocks(np.frombuffer(b"".join(texts), "<u4")))
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names=names)

        for batch in (part for whole in batches for part in slices(whole, most=1 << 24)):
            encoded = words.encode([text or "" for text in batch.column(1).to_pylist()])
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= SEGMENT:
                    yield segment()
                    number, before, doc_ids, texts, held = number + 1, before + held, [], [], 0
        if texts:
            yield segment()

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, "part int, segment int, before long, n_tokens long, doc_ids array<long>, "
                           "doc_tokens array<long>, blocks binary")
     .write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: `doc_id`, `start` (ids of all documents before
    it), `n_tokens`, and `ids` as little-endian unsigned 32-bit bytes."""
    files = spark.read.parquet(folder)
    parts = files.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()  # one row for each writing task
    first, total = {}, 0
    for part, n_tokens in parts:
        first[part] = total
        total += n_tokens

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, doc_ids, sizes, blocks = (column[row].as_py() for column in batch.columns)
                sizes = np.array(sizes, np.int64)
                ends = np.cumsum(sizes)
                ids = unpack_blocks(blocks).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(first[part] + before + ends - sizes), pa.array(sizes),
                     pa.array([ids[4 * (end - n): 4 * end] for end, n in zip(ends, sizes)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (files.select("part", "before", "doc_ids", "doc_tokens", "blocks")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))
