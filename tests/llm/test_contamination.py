import numpy as np
import pyarrow as pa

from depthkit.llm.contamination import find_overlaps
from depthkit.llm.words import word_hashes

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"


def test_word_hashes_follow_words():
    texts = pa.array(["A bc\ta", None, "", "  ", "bc é bc\n", "x" * 9000 + " é"])
    words, bounds = word_hashes(texts)
    assert np.diff(bounds).tolist() == [3, 0, 0, 0, 3, 2]
    assert words[0] == words[2] and words[1] == words[3] == words[5] and words[4] == words[7]
    assert len(set(words.tolist())) == 4


def overlaps(spark, documents, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal)
            for r in find_overlaps(documents(rows), benchmark).collect()}


def test_finds_whole_changed_and_partial_passages(spark, documents):
    changed = ITEM.replace("four ", "FOUR ").replace("five", "other").replace("twelve", "other")
    rows = [(1, f"here it is: {ITEM} and more"), (2, f"intro {changed}"), (3, "one two three four five six and others"),
            (4, " ".join(ITEM.split()[2:])), (5, None), (6, ""), (7, ITEM.replace(" ", "\n")), (7, ITEM.replace(" ", "\n")),
            (8, " ".join(reversed(ITEM.split()))), (9, "x " * 5000 + ITEM)]
    found = overlaps(spark, documents, rows, [(10, ITEM), (11, None), (12, ""), (13, "one two"), (10, ITEM)])
    assert found == {(1, 10): (3, 16, 16), (2, 10): (1, 16, 14), (4, 10): (0, 14, 14), (7, 10): (0, 16, 16),
                     (9, 10): (5000, 16, 16)}


def test_every_fifth_word_replaced(spark, documents):
    words = [f"w{i}" for i in range(40)]
    changed = [w if i % 6 else "zzz" for i, w in enumerate(words)]
    assert overlaps(spark, documents, [(1, " ".join(changed))], [(1, " ".join(words))]) == {(1, 1): (1, 39, 33)}


def test_empty_tables(spark, documents):
    assert overlaps(spark, documents, [], [(1, ITEM)]) == {}
    assert overlaps(spark, documents, [(1, ITEM)], []) == {}
