import random
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from depthkit.llm.packing import Piece, Windows, pack_documents
from depthkit.llm.tokens import read_tokenizer, words_for_task, words_of

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", FILES)
def test_word_memo_gives_the_tokenizers_ids(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    tokenizer.encode_special_tokens = True
    words = words_of(read_tokenizer(f"{tokenizer_dir}/{name}"))
    draw = random.Random(1)
    texts = ["", "\n", "a\n\nb", "it's I'll, OK?", "<|endoftext|> a", "12 34,5", "\x1c!\x1ca", "日本語 テキスト\n好", "İ. İa"]
    texts += ["".join(draw.choice("ab .,\n\t'sé1\x1c\xa0!İΣ́") for _ in range(draw.randrange(14))) for _ in range(3000)]
    for text, ids in zip(texts, words.encode(texts)):
        assert ids == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_a_task_leaves_no_words_in_its_worker(tokenizer_dir):
    definition = read_tokenizer(f"{tokenizer_dir}/{FILES[0]}")
    with words_for_task(definition) as words:
        words.encode(["some words, and more"])
        assert words
    assert not words_of(definition)


def test_every_id_lies_in_one_gapless_window(documents, tokenizer_dir):
    rows = [(i, "Some words, and more. " * (i % 41)) for i in range(300)] + [(900, None), (901, ""), (901, "")]
    out = pack_documents(documents(rows), f"{tokenizer_dir}/{FILES[0]}", window=64).collect()
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{FILES[0]}")
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for row in out:
        by_doc[row.doc_id].append(row)
        by_window[row.sequence_id].append(row)
    for doc_id, text in rows[:-2]:
        pieces = sorted(by_doc[doc_id], key=lambda r: r.start)
        ids = array("I", tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        assert b"".join(bytes(p.ids) for p in pieces) == ids.tobytes()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
        assert [p.start for p in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    assert len(by_doc[901]) == 2
    for pieces in by_window.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    sizes = [sum(p.length for p in pieces) for pieces in by_window.values()]
    assert max(sizes) == 64 and sum(size < 64 for size in sizes) <= 3  # one for each input partition


def test_empty_table_gives_no_pieces(documents, tokenizer_dir):
    assert pack_documents(documents([]), f"{tokenizer_dir}/{FILES[0]}").count() == 0


def test_levels_match_a_direct_search_for_the_least_sum_of_squares():
    draw, size = random.Random(2), 20
    windows = Windows(size, most_open=10**6)
    for _ in range(500):
        length = draw.randint(1, size)
        count = windows.count.tolist()
        def squares(level):
            after = count[:]
            after[level] -= level > 0
            after[level + length] += level + length < size
            return sum(n * n for n in after[1:size])
        choices = [0] + [h for h in range(1, size - length + 1) if count[h]]
        level = windows.best_level(length)
        assert level in choices and squares(level) == min(map(squares, choices))
        list(windows.place(Piece(0, 0, length, bytes(4 * length))))
