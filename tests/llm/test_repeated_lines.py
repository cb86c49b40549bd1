import random
import re
from collections import defaultdict

import numpy as np

from depthkit.llm.repeated_lines import PerfectHash, drop_repeated_lines


def test_perfect_hash_numbers_all_keys_once():
    draw = np.random.default_rng(4)
    for size in (0, 1, 2, 1000, 30_000):
        keys = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
        numbers = PerfectHash(PerfectHash.levels_of(keys)).numbers(keys)
        assert sorted(numbers) == list(range(len(keys)))


def expected(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        yield doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)


def test_same_as_a_direct_search(documents):
    draw = random.Random(5)
    pool = [f"{word} line of a page, number {i}" for i, word in enumerate("Über the éé A few".split() * 6)]
    pool += ["short", "", "\t ", "ééééé ééééé ééééé éé", "ééééé ééééé ééééé ééé", "x" * 20, "X" * 20 + "\r", "  " + "x" * 20,
             "\xa0" + "x" * 20, "É" * 20, "é" * 20]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randrange(9)))) for i in range(120)] + [(200, None), (201, "")]
    out = drop_repeated_lines(documents(rows))
    assert out.columns == ["doc_id", "text", "lang", "source", "hash", "ids", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()) == sorted(expected(rows))


def test_nothing_repeats_and_empty_table(documents):
    assert [r.text for r in drop_repeated_lines(documents([(1, "a line that is long enough")])).collect()] == [
        "a line that is long enough"]
    assert drop_repeated_lines(documents([])).count() == 0
