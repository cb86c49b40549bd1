"""Packs tokenized documents into training windows by the sum-of-squares rule."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from depthkit.llm.tokens import WordTokens, read_tokenizer, words_for_task
from depthkit.llm.words import slices


class Piece(NamedTuple):
    """A run of one document's ids; `start` counts that document's ids before it."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, size: int) -> tuple[Piece, Piece | None]:
        """The first `size` ids, and the rest if there is any."""
        if self.length <= size:
            return self, None
        return (self._replace(ids=self.ids[:4 * size]),
                self._replace(ids=self.ids[4 * size:], start=self.start + size))


class Windows:
    """Partially filled windows, counted by fill level.

    `count[h]` is the number of windows that hold h ids. A piece goes to the level where moving
    one window up changes the sum of the squared counts least. That keeps the levels even, so
    that most pieces find a window which they fill exactly.
    """

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open, self.open = size, most_open, 0
        self.count = np.zeros(size + 1, dtype=np.int64)
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size)]

    def best_level(self, length: int) -> int:
        """The fill level to put a piece on; 0 opens a window. The fullest of equals wins."""
        before, after = self.count[: self.size - length + 1], self.count[length:]
        change = 2 * (after - before) + 2
        change[-1] -= 1  # a full window is no longer counted
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * after[0] + 1 if length < self.size else 0
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Adds a piece; yields the windows that are complete now."""
        level = self.best_level(piece.length)
        window = []
        if level:
            window = self.levels[level].pop()
            self.count[level] -= 1
            self.open -= 1
        window.append(piece)
        if level + piece.length == self.size:
            yield window
            return
        self.levels[level + piece.length].append(window)
        self.count[level + piece.length] += 1
        self.open += 1
        if self.open > self.most_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Completes the open windows with ids cut from the emptiest; one at most stays short."""
        rest = deque((self.size - level, window) for level in range(self.size - 1, 0, -1)
                     for window in self.levels[level])
        while rest:
            room, window = rest.popleft()
            while room and rest:
                donor = rest[-1][1]
                taken, left = donor.pop().cut(room)
                window.append(taken)
                room -= taken.length
                if left:
                    donor.append(left)
                elif not donor:
                    rest.pop()
            yield window
        self.open, self.levels = 0, [[] for _ in range(self.size)]
        self.count[:] = 0


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", most_open: int = 4096) -> DataFrame:
    """Every id of every document in exactly one window of at most `window` ids.

    Each row is a piece of a document: `start` and `length` in ids, `doc_tokens` of the whole
    document, `sequence_id` of its window, `offset` there, and `ids` as little-endian unsigned
    32-bit bytes. A document ends with `end_id`; null text counts as empty, so it gives that id
    alone. Documents longer than a window fill whole windows first. Repeated rows are packed as
    often as they occur, an empty table gives no rows, and other columns are ignored.

    Each task packs the rows it reads, without a shuffle. It holds `most_open` unfinished windows
    at most and leaves one short window at its end.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("ids", T.BinaryType())])
    end = int(end_id).to_bytes(4, "little")

    def complete(batches: Iterator[pa.RecordBatch], words: WordTokens) -> Iterator[list[Piece]]:
        windows = Windows(window, most_open)
        for batch in (part for whole in batches for part in slices(whole, most=1 << 24)):
            texts = words.encode([text or "" for text in batch.column(1).to_pylist()])
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                ids += end
                rest = Piece(doc_id, 0, len(ids) // 4, ids)
                while rest.length > window:
                    full, rest = rest.cut(window)
                    yield [full]
                yield from windows.place(rest)
        yield from windows.close()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        rows, held = [], 0
        with words_for_task(definition.value) as words:
            for number, pieces in enumerate(complete(batches, words)):
                offset = 0
                for piece in pieces:
                    rows.append((piece.doc_id, piece.start, piece.length, piece.doc_tokens,
                                 first + number, offset, piece.ids))
                    offset += piece.length
                held += offset
                if held > 1_000_000:
                    yield as_batch(rows)
                    rows, held = [], 0
        yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        arrow = to_arrow_schema(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)
