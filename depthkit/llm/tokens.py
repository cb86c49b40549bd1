"""Token ids of whole texts by a saved BPE tokenizer, with a memo of words already seen.

Text repeats its words, and the tokenizers used here never merge across the white space in front
of a word. So the ids of a text are the ids of its words in a row, and each worker asks the
tokenizer only for words it has not met. Ids are handled as little-endian unsigned 32-bit bytes.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: Where a text has none of these, each word has exactly one space or line end in front of it.
DOUBLE_SPACES = ("  ", "\n\n", " \n", "\n ")
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
CLOSING_MARKS = ".,;:!?"


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON definition, to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def words_of(definition: str) -> WordTokens:
    """This worker's memo for a tokenizer; it outlives a task when Spark reuses the worker."""
    return WordTokens(Tokenizer.from_str(definition))


@contextmanager
def words_for_task(definition: str) -> Iterator[WordTokens]:
    """The worker's memo, emptied when the task ends.

    Idle workers stay for the stages that follow, and a full memo would take memory from those.
    """
    words = words_of(definition)
    try:
        yield words
    finally:
        words.clear()


def byte_alphabet() -> dict[int, str]:
    """The printable characters by which byte-level BPE writes the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def merge_table(tokenizer: Tokenizer) -> BPE:
    """The tokenizer's merges without their own cache, which costs more than it saves on new words."""
    model = json.loads(tokenizer.to_str())["model"]
    merges = [tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")) for pair in model["merges"]]
    options = {name: model[name] for name in ("unk_token", "continuing_subword_prefix", "end_of_word_suffix")
               if model.get(name)}
    return BPE(model["vocab"], merges, cache_capacity=0, **options)


class WordTokens(dict):
    """Maps a word to the ids it has after a space; "\\n" and a word, to their ids together.

    For tokenizers that keep a run of letters, with the space before it, in one piece. At most
    `limit` words are kept, some 200 MB; later new words are encoded each time. Control strings such as an
    end-of-text marker are ordinary text.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 1_000_000):
        super().__init__()
        tokenizer.encode_special_tokens = True
        self.tokenizer, self.model, self.limit = tokenizer, merge_table(tokenizer), limit
        self.normalizer, self.alphabet = tokenizer.normalizer, byte_alphabet()
        self.newline = self._ids("\n")
        self.space = self.alphabet[32] if self._ids(" a") != self._ids("a") else ""
        self.folds = self._ids("A") == self._ids("a")
        self.marks = {mark: self._ids(mark) for mark in CLOSING_MARKS}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Each different word of the batch is looked up once."""
        if self.folds:
            texts = [text.replace("Σ", "σ").lower() for text in texts]  # lower() alone looks around a sigma
        regular = [not text[:1].isspace() and not any(pair in text for pair in DOUBLE_SPACES) for text in texts]
        words = pc.split_pattern(pa.array(["\n" + text.replace("\n", " \n") if plain else "\n"
                                           for text, plain in zip(texts, regular)], pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        found = coded.dictionary.to_numpy(zero_copy_only=False)
        known = pa.array(list(map(self.__getitem__, found)), pa.large_binary())
        _, ends, ids = known.take(coded.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        ids, skipped = memoryview(ids or b""), len(self.newline)
        return [bytes(ids[start + skipped: end]) if plain else b"".join(map(self._piece, PIECE.findall(text)))
                for text, plain, start, end in zip(texts, regular, ends, ends[1:])]

    def _piece(self, piece: str) -> bytes:
        """Ids of a word with the white space before it."""
        if piece[0] == "\n":
            return self[piece]
        if piece[0] == " " and piece[1:2] != "\n":
            return self[piece[1:]]
        return self._ids(piece)

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str, space: str = "") -> bytes:
        """Ids of a run of letters, straight from the merge table."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.alphabet)
        return array("I", [token.id for token in self.model.tokenize(space + word)]).tobytes()

    def __missing__(self, key: str) -> bytes:
        after_line = key[:1] == "\n"
        word = key[1:] if after_line else key
        plain = word if word.isascii() or not self.normalizer else self.normalizer.normalize_str(word)
        if word.isalpha() and plain.isalpha():
            ids = self.newline + self._letters(plain) if after_line else self._letters(plain, self.space)
        elif word[-1:] in self.marks and word[:-1].isalpha() and plain[:-1].isalpha():
            ids = self[key[:-1]] + self.marks[word[-1]]
        else:
            ids = self._ids(key if after_line else " " + key)
        if len(self) < self.limit:
            self[key] = ids
        return ids
