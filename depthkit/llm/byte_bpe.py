"""Byte-level BPE in Spark expressions: texts to token ids by a table of ranks, and back.

Texts are cut into words. Each task merges the bytes of every different word of its next documents
once, in a fold of higher-order functions, and puts the ids together. So no words are shuffled, and the
work for a gigabyte stays the same in a corpus of any size.

A token can only arise where its text stands. So the fold takes the tokens that a word contains, by
rank, and merges the pair of each wherever it stands. A merge never makes way for one of a lower
rank, since each token has a higher rank than the two that it is made of.

While it is merged, a word is a string with one character for each token: U+0000 to U+00FF for the
bytes, and FIRST_MERGED plus the rank for longer tokens.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthkit.llm.words import text_bytes

#: How texts are cut before merging. (?U) gives \s its Unicode meaning.
WORDS = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FIRST_MERGED = 0x10000
#: Words that are encoded together, some five megabytes of text.
BATCH_WORDS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank, which is also the id, of each token: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def last_parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens from which a longer one is merged."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        i = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def merged_char(token: bytes, ranks: dict[bytes, int]) -> str:
    return chr(FIRST_MERGED + ranks[token]) if len(token) > 1 else chr(token[0])


def literal(values: list, kind: str) -> Column:
    """A constant array. Spark parses it once, when it plans the query."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def encode_words(words: Column, contained: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of each word, from the ranks of the longer tokens that it contains, in ascending order."""
    pair_of, char_of = [""] * (max(ranks.values()) + 1), [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        if len(token) > 1:
            pair_of[rank] = "".join(merged_char(part, ranks) for part in last_parts(token, ranks))
            char_of[rank] = merged_char(token, ranks)
    pairs, chars = literal(pair_of, "string"), literal(char_of, "string")
    byte_ids = literal([ranks[bytes([b])] for b in range(256)], "int")

    def merge(word: Column, rank: Column) -> Column:
        return F.replace(word, F.get(pairs, rank), F.get(chars, rank))

    def token_id(char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 256, F.get(byte_ids, code)).otherwise(code - FIRST_MERGED)

    return F.zip_with(words, contained, lambda word, found: F.transform(
        F.split(F.aggregate(found, F.decode(word.cast("binary"), "ISO-8859-1"), merge), ""), token_id))


class TokenFinder:
    """Finds the tokens of two bytes or more that words contain, by hashes of all their substrings.

    Tokens that only share a hash do no harm, as their pair isn't there to be merged.
    """

    FACTOR = np.uint64(0x9E3779B97F4A7C15)
    CELL_BITS = 16

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * self.FACTOR) >> np.uint64(64 - self.CELL_BITS)

    def __init__(self, ranks: dict[bytes, int]):
        self.by_length = {}
        for length in sorted({len(token) for token in ranks} - {1}):
            tokens = [token for token in ranks if len(token) == length]
            hashes = np.zeros(len(tokens), np.uint64)
            for column in np.frombuffer(b"".join(tokens), np.uint8).reshape(-1, length).T:
                hashes = hashes * self.FACTOR + column + np.uint64(1)
            order = np.argsort(hashes)
            taken = np.zeros(1 << self.CELL_BITS, bool)
            taken[self.cells(hashes)] = True
            self.by_length[length] = taken, hashes[order], np.array([ranks[token] for token in tokens])[order]

    def contained(self, words: pa.Array, step: int = 1 << 15) -> pa.Array:
        """A list of ranks for each word, in ascending order; `step` words at a time bound the memory."""
        return pa.concat_arrays([self._contained(words.slice(i, step)) for i in range(0, max(len(words), 1), step)])

    def _contained(self, words: pa.Array) -> pa.Array:
        data, ends = text_bytes(words)
        owner = np.repeat(np.arange(len(words)), np.diff(ends))
        places, left = np.arange(len(data)), ends[1:][owner] - np.arange(len(data))
        hashes, found = data.astype(np.uint64) + np.uint64(1), [np.empty(0, np.int64)]
        for length in range(2, max(self.by_length, default=1) + 1):
            longer = left >= length
            places, left, hashes = places[longer], left[longer], hashes[longer]
            if not len(places):
                break
            hashes = hashes * self.FACTOR + data[places + length - 1] + np.uint64(1)
            if length in self.by_length:
                taken, known, ranks = self.by_length[length]
                likely = np.flatnonzero(taken[self.cells(hashes)])
                at = np.minimum(np.searchsorted(known, hashes[likely]), len(known) - 1)
                hit = known[at] == hashes[likely]
                found.append(owner[places[likely[hit]]] << 32 | ranks[at[hit]])
        pairs = np.sort(np.concatenate(found))
        offsets = np.searchsorted(pairs, np.arange(len(words) + 1) << 32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()))


def distinct_words(batches: Iterator[pa.RecordBatch], finder: TokenFinder) -> Iterator[pa.RecordBatch]:
    """A row for many documents together: their ids, how many words each has, its words' numbers, and those
    words with the tokens that they contain."""
    for batch in batches:
        ids, words = batch.columns
        ends, first = words.offsets.to_numpy(), 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + BATCH_WORDS, side="right")) - 1)
            part = words.slice(first, last - first)
            coded = part.flatten().dictionary_encode()
            columns = [ids.slice(first, last - first), part.value_lengths(), coded.indices, coded.dictionary,
                       finder.contained(coded.dictionary)]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], c) for c in columns],
                                             ["ids", "sizes", "numbers", "words", "contained"])
            first = last


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The token ids of each document, from those of its words, as a list and as bytes."""
    for batch in batches:
        for row in range(len(batch)):
            ids, sizes, numbers, codes = (column.slice(row, 1).flatten() for column in batch.columns)
            tokens = codes.take(numbers)
            ends = (tokens.offsets.to_numpy() - tokens.offsets[0].as_py())[np.append(0, np.cumsum(sizes.to_numpy()))]
            flat = tokens.flatten()
            packed = pa.Array.from_buffers(pa.binary(), len(ids), [
                None, pa.py_buffer(4 * ends), pa.py_buffer(flat.to_numpy().astype("<u4"))])
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, flat), packed], ["doc_id", "ids", "packed"])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's `doc_id` and token `ids`, also `packed` as little-endian unsigned 32-bit numbers.

    Control strings such as an end-of-text marker are ordinary text. Null and empty texts have no
    ids. Repeated rows give a row each, an empty table none, and other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    words = docs.select(id_col, F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORDS), F.lit(0)).alias("words"))
    together = words.mapInArrow(
        lambda batches: distinct_words(batches, TokenFinder(ranks)),
        f"ids array<{id_type}>, sizes array<int>, numbers array<int>, words array<string>, contained array<array<int>>")
    coded = together.select("ids", "sizes", "numbers", encode_words(F.col("words"), F.col("contained"), ranks).alias("codes"))
    return coded.mapInArrow(joined_ids, f"doc_id {id_type}, ids array<int>, packed binary")


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of the text that token ids stand for; cut between tokens, they need not be whole characters."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = base64.b64encode(token).decode()
    table = literal(pieces, "binary")
    return F.array_join(F.transform(ids, lambda i: F.get(table, i).cast("string")), "").cast("binary")
