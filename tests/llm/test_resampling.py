import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from depthkit.llm.resampling import kth_key, resample


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(docs, target, percent, least):
    source = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, n_words])
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[: percent * len(able) // 100], 1)}
    return {r[0]: (*r[1:4], ranks.get(r[0])) for r in rows}


def test_draw_matches_direct_sort(documents):
    draw = random.Random(2)
    words = ["Alpha", "beta", "É", "é", "x1", "GAMMA", "d-e", "naïve", "K", "\n", "日本"]
    docs = [(i, " ".join(draw.choice(words[i % 5:]) for _ in range(draw.randrange(60)))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "." * 50), (903, "É" * 3000), (-4, docs[3][1])]
    target = ["alpha beta BETA gamma x1", None, "é É"]
    out = resample(documents(docs), documents(list(enumerate(target)))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in out} == expected(docs, target, 25, 20)


def test_repeated_rows_are_drawn_each(documents):
    docs = [(1, "a b c " * 10)] * 8 + [(2, None)]
    out = resample(documents(docs), documents([(0, "a")]), percent=50).collect()
    assert sorted(r["rank"] for r in out if r["rank"]) == [1, 2, 3, 4] and len(out) == 9


def test_kth_key_among_ties(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("place"))
    keys = sorted((i % 3, i) for i in range(3000))
    for k in (1, 2, 1000, 1001, 1777, 3000):
        assert kth_key(rows, k) == keys[k - 1]


def test_empty_tables(documents):
    assert resample(documents([]), documents([])).count() == 0
    assert resample(documents([(1, "one")]), documents([])).first()["rank"] is None
