import random
import re

from pyspark.sql import functions as F

from depthkit.llm.personal_data import candidates, find_personal_data, likely, reliabilities


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    def add(order, kind, pattern, good):
        for m in re.finditer(pattern, text):
            if good(m[0], re.sub("[^0-9]", "", m[0])):
                found.append((m.start(), order, kind, m.end(), m[0]))
    add(0, "email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True)
    add(1, "ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: max(map(int, s.split("."))) <= 255)
    add(2, "card", r"[0-9]([\x20-]?[0-9])+", lambda s, d: 12 <= len(d) <= 19 and luhn(d))
    add(3, "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15)
    return [(kind, start, end) for start, _, kind, end, _ in sorted(found)]


def spans(documents, texts):
    out = find_personal_data(documents(list(enumerate(texts)))).collect()
    assert len(out) == len(texts)
    return {r.doc_id: r.spans for r in out}


def test_certain_spans_match_the_plain_patterns(documents):
    # All addresses and numbers here are made up for the test.
    draw = random.Random(10)
    texts = [None, "", "a.b@c.de", "x a@b.c_d@e.f.g, é𝒳 +1 (555) 010-9999.", "4111 1111 1111 1111 4111-1111-1111-1111", "a@b..c a@.b.c",
             "1.2.3.4.5.6.7.8 001.002.3.4 256.1.1.1", "1 2 3 4 5 6 7 8 9 " * 4000, "a@" + "b." * 20000 + "c", "x" * 100_000, "" * 3 + "55",
             "a@b.c" * 3, "+1-" + "2" * 9 + "-", "@@ a@ @b.c", "1.1.1.1" * 3, "4111111111111111 1", "a.@b.c. a@b-.c-"]
    pieces = ["a", "b.", "@", "c.d", ".", "_", "-", " ", "12", "4111111111111111", "1.2.3.4", "+49 ", "555 0100 ", "é", "(", ")", "@x.yz", "\n"]
    texts += ["".join(draw.choice(pieces) for _ in range(draw.randrange(25))) for _ in range(400)]
    for i, found in spans(documents, texts).items():
        assert [(s.kind, s.start, s.end) for s in found if s.certain] == expected(texts[i] or ""), texts[i][:99]
        assert all(texts[i][s.start:s.end] == s.span for s in found if s.kind != "card")


def test_secrets_are_told_from_other_long_words(documents):
    # Made-up credentials for the test.
    draw = random.Random(11)
    code = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(40))
    texts = [f'some text token = "{code()}" and more' for _ in range(60)] + [f"write to me{i}@mail.com now" for i in range(40)]
    texts += [f"a {'-'.join(['well', 'known', 'phrase', 'here'])} and Donaudampfschifffahrtsgesellschaft {i}" for i in range(60)]
    for i, found in spans(documents, texts).items():
        assert [s.kind for s in found] == (["secret"] if i < 60 else ["email"] if i < 100 else [])


def test_wider_candidates_are_judged_right_on_held_out_texts(documents):
    # All names and numbers here are made up for the test.
    def texts(seed):
        draw, rows = random.Random(seed), []
        n = lambda size: "".join(draw.choice("23456789") for _ in range(size))
        for _ in range(50):
            rows += [(f"{draw.choice(['Call', 'phone:', 'call me at'])} ({n(3)}) {n(3)}-{n(4)} today", True),
                     (f"Tel. 0{n(3)} {n(3)}{n(4)}, or later", True), (f"order {n(10)} was sent", False), (f"made 20{n(2)}-{n(3)}-{n(3)} units", False),
                     (f"{draw.choice(['Dear', 'Contact', 'and then'])} {draw.choice(['Anna', 'Peter', 'Maria'])} {draw.choice(['Smith', 'Weber', 'Rossi'])} wrote", True),
                     (f"near {draw.choice(['Virginia', 'Georgia', 'Paris'])} {draw.choice(['Beach', 'State', 'Station'])} again", False)]
        return rows
    def spans_of(rows):
        docs = documents([(i, text) for i, (text, _) in enumerate(rows)])
        return candidates(docs.select("doc_id", "text", F.col("doc_id").alias("row")))
    held_out = texts(14)
    found = {r.doc_id for r in spans_of(held_out).where(likely(spans_of(texts(13)))).collect()}
    right = [(i in found) == personal for i, (_, personal) in enumerate(held_out)]
    assert sum(right) / len(right) > 0.95, [held_out[i] for i, r in enumerate(right) if not r][:9]


def test_national_numbers_and_names_are_reported(documents):
    # Made-up people and numbers for the test.
    found = spans(documents, ["Call (555) 123-4567 now", "Dear Anna Smith, hello", "phone +49 (555) 123-4567"])
    assert [[(s.kind, s.span, s.certain) for s in found[i]] for i in range(3)] == [
        [("phone", "(555) 123-4567", False)], [("name", "Anna Smith", False)], [("phone", "+49 (555) 123-4567", True)]]


def test_labelers_that_agree_are_trusted():
    patterns = [((1, 1, 1, -1), 40), ((0, 0, 0, -1), 40), ((1, 1, 0, -1), 15), ((0, 0, 1, -1), 15), ((-1, -1, -1, -1), 1)]
    belief, right = reliabilities(patterns)
    assert belief[1, 1, 0, -1] > 0.9 and belief[0, 0, 1, -1] < 0.1 and right[0] > right[2]


def test_empty_table(documents):
    assert find_personal_data(documents([])).count() == 0
