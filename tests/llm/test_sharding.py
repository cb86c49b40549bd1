import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np

from depthkit.llm.sharding import cuts_at, even_cuts, least_capacity, shard_by_bytes


def test_capacity_is_the_least_over_all_cuts():
    sizes = np.array([5, 1, 7, 2, 2, 9, 3, 1])
    for shards in (1, 2, 3, 8, 12):
        best = min(max(sizes[a:b].sum() for a, b in zip((0, *cut), (*cut, 8)))
                   for cut in combinations(range(1, 8), min(shards, 8) - 1))
        assert least_capacity(sizes, shards) == best
        assert cuts_at(best - 1, np.cumsum(sizes), shards) is None


def test_even_cuts_keep_to_the_capacity():
    draw = np.random.default_rng(13)
    for _ in range(300):
        sizes, shards = draw.integers(1, 40, draw.integers(1, 60)) ** 2, int(draw.integers(1, 12))
        capacity, ends = least_capacity(sizes, shards), np.cumsum(sizes)
        cuts = even_cuts(capacity, ends, shards)
        filled = np.diff(np.append(0, ends)[np.append(0, cuts)])
        assert len(cuts) == shards and cuts[-1] == len(sizes) and (filled >= 0).all() and filled.max() <= capacity


def test_slots_are_gapless_and_equal_texts_share_a_shard(documents):
    rows = [(i, f"text {i % 70} é" * (i % 9)) for i in range(400)] + [(500, None), (501, ""), (502, "x"), (502, "x")]
    out = shard_by_bytes(documents(rows), shards=7).collect()
    assert len(out) == len(rows)
    slots, of_text, sizes, texts = defaultdict(list), defaultdict(set), defaultdict(int), dict(rows)
    for row in out:
        data = (texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[row.shard].append(row.slot)
        of_text[data].add(row.shard)
        sizes[row.shard] += row["size"]
    assert set(slots) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in of_text.values())
    assert max(sizes.values()) < 1.3 * sum(sizes.values()) / 7


def test_empty_table(documents):
    assert shard_by_bytes(documents([])).collect() == []
