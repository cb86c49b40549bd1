import random
import re
from collections import defaultdict

from depthkit.llm.quality import judge_documents


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    repeated = {i + j for starts in places.values() if len(starts) > 1 for i in starts for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_measures_match_direct_counts(documents):
    draw = random.Random(8)
    texts = ["", None, " \n\t ", "one", "é\xa0é 𝒳 $#\r\n|", "a b c d e f g h", "a b c d e f g h i", "a " * 40, "a b c " * 30,
             " lead\n lead\nlead\n\n\n \n", "x" * 5000]
    texts += [" ".join(draw.choice(["a", "b", "c\n", "é#"]) for _ in range(draw.randrange(60))) for _ in range(150)]
    out = judge_documents(documents(list(enumerate(texts)) + [(1, None)])).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert found == counts(texts[r.doc_id] or ""), texts[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_one_broken_rule_rejects_on_bad_hosts_only(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"word{i} #" if i % 4 == 0 else f"word{i}" for i in range(60))
    worse = noisy + "\nsame line" * 30
    rows = [(i, noisy if i % 10 else clean, "bad") for i in range(100)]
    rows += [(i, clean if i % 10 else noisy, f"good{i % 29}") for i in range(100, 400)] + [(500, noisy, None), (501, worse, "good1")]
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] == (i % 10 == 0) for i in range(100))
    assert all(kept[i] for i in range(100, 400)) and kept[500] and not kept[501]


def test_empty_table(documents):
    assert judge_documents(documents([])).count() == 0
