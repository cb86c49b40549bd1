import random
import re
from itertools import permutations

from depthkit.llm.filter_audit import audit_filters


def failed(doc_id, text, texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
             "E": any(other < doc_id and text == t for other, t, _ in texts)}
    return {name for name, fails in tests.items() if fails}


def expected(texts, marks):
    """Runs the filters one after another in each order."""
    out = {}
    for part in {part for *_, part in texts}:
        docs = [(i, failed(i, text, texts)) for i, text, p in texts if p == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shares[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in docs) - len(gone), sum(f == {name} for _, f in docs),
                    sum(marks.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(marks.get(i, (0, 0))[1] == 1 for i, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return out


def test_every_order_matches_running_the_filters(spark):
    draw = random.Random(4)
    pool = ["", " \t", "ABC é", "one two", "a # b", *(" ".join(draw.choice(["w", "X", f"v{i}", "&"]) + str(draw.randrange(n))
                                                      for i in range(110)) for n in (2, 30, 900, 900, 900))]
    pool.append(" ".join(f"word{i}" for i in range(300)))
    rows = [(i, draw.choice([*pool, None]), draw.choice(["en", "fr", "", None])) for i in range(300)]
    rows += rows[:5]
    marks = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 300, 2)}
    docs = spark.createDataFrame([(*row, 1, True) for row in rows], "doc_id long, text string, lang string, n long, good boolean")
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    out = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit_filters(docs.repartition(5), labels).collect()}
    assert out == expected([(i, text or "", part or "") for i, text, part in rows], marks)


def test_empty_tables(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(documents([]), labels).count() == 0
    assert {r.kept for r in audit_filters(documents([(1, None)]), labels).collect()} == {0, 1}
