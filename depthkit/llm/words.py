"""Hashes of all words and word runs of a batch of texts, computed on whole arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Words longer than this use its powers again.
LONGEST = 4096


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values() -> np.ndarray:
    """A random value for each byte; capitals A-Z count as a-z, and white space as nothing."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    values[WHITE_SPACE] = 0
    return values


VALUES = byte_values()
POWERS = np.multiply.accumulate(np.full(LONGEST, 0x9E3779B97F4A7C15 | 1, np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each text starts and ends; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of each text, and where each text's words start and end.

    Words are parted by ASCII white space; A-Z and a-z count as equal.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~WHITE_SPACE[data]
    starting = inside.copy()
    starting[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starting[edges] = inside[edges]
    starts = np.flatnonzero(starting)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    hashes = np.add.reduceat(VALUES[data[starts[0]:]] * POWERS[place % LONGEST], starts - starts[0])
    return mixed(hashes), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, places: tuple[int, ...] | range) -> np.ndarray:
    """For each word, a hash of the words at these distances after it; the last ones are left out."""
    count = max(0, len(words) - max(places))
    total = np.zeros(count, np.uint64)
    for number, place in enumerate(places):
        total += words[place: place + count] * np.uint64(2 * number * number + 6 * number + 3)
    return mixed(total)


def slices(batch: pa.RecordBatch, text: int = 1, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of a batch with about `most` bytes of text at a time, to bound the memory for a step."""
    ends = text_bytes(batch.column(text))[1][1:]
    first = 0
    while first < len(ends):
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + most, side="right")))
        yield batch.slice(first, last - first)
        first = last
