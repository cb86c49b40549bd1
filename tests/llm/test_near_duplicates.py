import random
from collections import Counter

import numpy as np
import pyarrow as pa

from depthkit.llm import near_duplicates
from depthkit.llm.near_duplicates import (
    connected, dart_minhash, linked, near_duplicate_classes, pairs_between_classes, shingle_units)


def similarity(a, b):
    def shingles(text):
        words = text.lower().split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / sum((a | b).values())


def prose(draw, size):
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(size))


def changed(draw, text, share):
    return " ".join("zz" + word if draw.random() < share else word for word in text.split())


def test_units_give_the_weighted_similarity():
    texts = ["a b c d e f g a b c d e", "A b c d e x a b c d e a b c d e", "a b", None, "", "a b c d e", "x y z w v u"]
    units, bounds = shingle_units(pa.array(texts))
    sets = [set(units[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
    assert [len(s) for s in sets] == [8, 12, 1, 1, 1, 1, 2]
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert len(sets[i] & sets[j]) / len(sets[i] | sets[j]) == similarity(a or "", b or "")


def test_signatures_estimate_the_similarity():
    draw = random.Random(6)
    for size in (9, 60, 3000):
        text = prose(draw, size) + " same words again and again" * (size // 10)
        other = changed(draw, text, 0.03)
        units, bounds = shingle_units(pa.array([text, other, text]))
        one, two, three = dart_minhash(units, bounds, 2000)
        assert (one == three).all() and (one != 2**64 - 1).all()
        assert abs(np.mean(one == two) - similarity(text, other)) < 0.05


def test_classes_match_a_comparison_of_all_pairs(documents):
    draw, rows = random.Random(7), []
    for group in range(25):
        text = prose(draw, draw.randrange(20, 300))
        rows += [(len(rows) + i, changed(draw, text, draw.choice([0, 0.01, 0.02, 0.2]))) for i in range(draw.randrange(1, 6))]
    rows += [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "one two"), (905, prose(draw, 40_000)), (905, rows[0][1])]
    rows = rows[:-1]
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])
    for i, (a, x) in enumerate(rows):
        for b, y in rows[:i]:
            if similarity(x or "", y or "") >= 0.8:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(rows)).collect()}
    assert found == {doc_id: root(doc_id) for doc_id, _ in rows}


def test_pairs_among_hundreds_of_pages_of_one_template(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    draw, rows = random.Random(8), []
    template = prose(draw, 200)
    for pair in range(200):
        common = f"{template} {' '.join(f'p{pair}x{i}' for i in range(12))}"
        rows += [(2 * pair + i, f"{common} {' '.join(f'o{pair}x{i}x{j}' for j in range(22))}") for i in range(2)]
    assert similarity(rows[0][1], rows[1][1]) > 0.8 > similarity(rows[0][1], rows[2][1]) > 0.7
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(rows)).collect()}
    assert found == {doc_id: doc_id // 2 * 2 for doc_id, _ in rows}


def test_join_between_classes_finds_every_similar_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    draw, rows = random.Random(12), []
    for i in range(120):
        units = [u for u in range(40 + draw.randrange(8)) if draw.random() > 0.1] + [1000 + draw.randrange(60) for _ in range(3)]
        rows.append((i, draw.choice([0, 0, 0, i]), sorted(set(units))))
    near = {(a, b) for a, root, x in rows for b, other, y in rows
            if a > b and root != other and len(set(x) & set(y)) >= 0.8 * len(set(x) | set(y))}
    sets = spark.createDataFrame(rows, "doc_id long, root long, units array<int>")
    pairs = pairs_between_classes(sets, 0.8)
    assert near and {(r.a, r.b) for r in linked(pairs, sets, 0.8).collect()} == near


def test_repeated_rows_and_empty_table(documents):
    out = near_duplicate_classes(documents([(3, "a b c"), (3, "a b c"), (5, "a b c")])).collect()
    assert sorted((r.doc_id, r.class_id) for r in out) == [(3, 3), (3, 3), (5, 3)]
    assert near_duplicate_classes(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected(edges).collect()} == {**{i: 0 for i in range(1, 61)}, 95: 90, 100: 90}


def test_components_of_many_links_are_joined_by_shuffles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", 0)
    test_components_of_a_long_chain(spark)


def test_components_of_few_links_take_few_shuffles(spark):
    edges, context = spark.createDataFrame([(i, i // 5 * 5) for i in range(100)], "a long, b long"), spark.sparkContext
    context.setJobGroup("few-links", "components of few links")
    try:
        assert {r.node: r.root for r in connected(edges).collect()} == {i: i // 5 * 5 for i in range(100) if i % 5}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("few-links") for s in tracker.getJobInfo(job).stageIds}
    assert len(stages) <= 30
