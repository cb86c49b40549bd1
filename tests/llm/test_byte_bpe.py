import os
import random
from array import array

import pytest
import tiktoken
from pyspark.sql import functions as F

from depthkit.llm.byte_bpe import decode_ids, encode_texts, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request, tokenizer_dir):
    return read_ranks(os.path.join(tokenizer_dir, request.param))


def test_ids_match_tiktoken_and_decode_to_the_text(documents, ranks):
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(6)
    signs = ["a", "e", "n", "th", "ing", "er", "'s", "'LL", " ", "  ", "\n", "\t", "\xa0", "\x85", "　", "\x00", "\x1c", "é",
             "ß", "日本", "語", "한", "ไทย", "🙂", "👩‍💻", "1", "23", "Ⅷ", ".", "--", "==", "\\1", "$1", "<|endoftext|>"]
    texts = ["", None, " ", "a" * 20_000, "=" * 9_999, " " * 5_000 + "x", "ab" * 3_000, "word " * 30_000]
    texts += ["".join(draw.choice(signs) for _ in range(draw.randrange(80))) for _ in range(400)]
    texts += ["".join(chr(draw.choice([draw.randrange(1, 0xD7FF), draw.randrange(97, 123)])) for _ in range(40)) for _ in range(50)]
    rows = list(enumerate(texts)) + [(0, None), (7, texts[7])]
    out = encode_texts(documents(rows), ranks).withColumn("decoded", decode_ids(F.col("ids"), ranks)).collect()
    assert len(out) == len(rows)
    for r in out:
        text = texts[r.doc_id] or ""
        assert r.ids == encoding.encode_ordinary(text) == array("I", r.packed).tolist(), text
        assert r.decoded.decode() == text


def test_empty_table(documents, ranks):
    assert encode_texts(documents([]), ranks).count() == 0
