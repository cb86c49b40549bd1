import random
import re

from depthkit.llm.licenses import NOTICES, PHRASES, find_licenses


def expected(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = {(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()}
    starts = sorted(i for i, _ in places)
    base = {label for _, label in places}
    share = {label: 0.0 for label in NOTICES}
    for sentence in re.split(r"\n\s*\n|[.!?;]+\s+", text):
        lines = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", line) for line in sentence.split("\n")]
        running = sum(lines, [])
        for label, notices in NOTICES.items():
            for notice in notices:
                span = 2 * len(notice.split())
                for block in lines + [running[i:i + span] for i in range(len(running))]:
                    share[label] = max(share[label], len(set(block) & set(notice.split())) / len(set(notice.split())))
    found = {label for label, s in share.items() if s >= 0.8}
    score = 1.0 if places else max((share[x] for x in found), default=0.0)
    return (len(words), len(places), starts[0] if starts else None, starts[-1] if starts else None,
            sorted(base), sorted(base | found), round(score, 9))


def test_same_as_comparing_every_sentence_with_every_notice(documents):
    draw = random.Random(9)
    texts = ["", None, "Released under the MIT License.", "undér the mit license", "under the mit licenseé", "cc-by-nc CC BY NC x",
             "Licensed under the Apache License, Version 2.0.\nmore", "apache_license version 2.5", "under\nthe\tmit--LICENSE",
             "licensed under gnu general public license version 3", "ünder the mit license under the mit license",
             "the license. Version 3 of the GNU. General public", "x" * 9000]
    pool = [w for notices in NOTICES.values() for n in notices for w in n.split()] + ["é", "other", ". And", "\n", ";"]
    texts += [" ".join(draw.choice(pool) for _ in range(draw.randrange(30))) for _ in range(60)]
    for notices in NOTICES.values():
        for notice in notices:
            for _ in range(6):
                texts.append("Start. " + " ".join(w for w in notice.split() if draw.random() > 0.15) + "\nrest")
    out = find_licenses(documents(list(enumerate(texts)) + [(0, "")])).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        found = (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, round(r.score, 9))
        assert found == expected(texts[r.doc_id] or ""), texts[r.doc_id]


def test_usual_headers_in_their_usual_wrapping(documents):
    headers = {
        "bsd": """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:""",
        "gpl-3": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or""",
        "mpl-2": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this""",
        "": """Redistribution and use in source and binary forms, with or without

modification, are permitted""",
    }
    out = find_licenses(documents(list(enumerate(headers.values())))).collect()
    assert {r.doc_id: r.labels for r in out} == {i: [x] if x else [] for i, x in enumerate(headers)}


def test_empty_table(documents):
    assert find_licenses(documents([])).count() == 0
