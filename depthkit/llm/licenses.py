"""Finds licence notices: set phrases, and sentences that contain most words of a known notice, also wrapped ones."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that part words. With capitals taken as small letters, words hold a-z, 0-9 and all beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WITHIN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Where a sentence ends: at a blank line, or at white space after a full stop.
SENTENCE_END = r"\n\s*\n|[.!?;]+\s+"

#: Phrases whose words prove a licence where they stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Usual sentences of licence notices, by label.
NOTICES = {
    "apache-2": ["licensed under the apache license version 2 0",
                 "you may not use this file except in compliance with the license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "cc-by-nc": ["licensed under cc by nc 4 0",
                 "licensed under the creative commons attribution noncommercial 4 0 international license"],
    "gpl-3": ["licensed under the gnu general public license version 3",
              "you can redistribute it and or modify it under the terms of the gnu general public license"],
    "mit": ["released under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "mpl-2": ["subject to the terms of the mozilla public license v 2 0"],
}


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN + "+"), "")


def phrase_places(text: Column, n_words: Column, phrase: str) -> Column:
    """How often a phrase stands in a text, and the word numbers of its first and last place."""
    words = phrase.split()
    pattern = f"(?i)(?<!{WITHIN})" + f"{BETWEEN}+".join(words) + f"(?!{WITHIN})"  # (?i) is for ASCII letters only
    parts = F.split(text, pattern)
    return F.when(text.rlike(pattern), F.struct(
        (F.size(parts) - 1).cast("long").alias("n"), F.size(words_of(F.get(parts, F.lit(0)))).cast("long").alias("first"),
        (n_words - F.size(words_of(F.element_at(parts, -1))) - len(words)).cast("long").alias("last")))


def most_common(sentence: Column, notice: Column, span: Column) -> Column:
    """The most words of a notice that stand in one line of a sentence, or in `span` words running over its line ends."""
    def common(words: Column) -> Column:
        return F.size(F.array_intersect(words, notice))

    lines = F.array_max(F.transform(F.split(sentence, "\n"), lambda line: common(words_of(line))))
    words = words_of(sentence)
    starts = F.filter(F.transform(words, lambda word, i: F.when(F.array_contains(notice, word), i + 1)), lambda i: i.isNotNull())
    runs = F.array_max(F.transform(starts, lambda i: common(F.slice(words, i, span))))
    return F.when(sentence.contains("\n"), F.greatest(lines, runs)).otherwise(lines)


def matching_notices(texts: DataFrame, notices: Mapping[str, Sequence[str]], threshold: float) -> DataFrame:
    """Each text (`doc_id`) and label where a sentence holds `threshold` of the words of a notice or more.

    An exact set-similarity join. All words of the notices are ordered by how many texts have them.
    A matching sentence lacks so few of a notice's words that it has one of the first, the rarest.
    Only sentences with such a word are joined. Those that are too short are left out, and so are
    pairs whose first common word has too few of the sentence's words after it, before the sets are
    compared. The notices are a setting, so what is held of them is small.

    Sentences end at blank lines and after full stops, not at line ends, since notices are usually
    wrapped. The words must stand in one line, or within twice the notice's length across lines;
    else a long list or table would hold the words of a notice by chance.
    """
    vocabulary = sorted({word for texts_ in notices.values() for text in texts_ for word in text.split()})
    lower = F.lower("text")
    counted = (texts.select(F.explode(F.array_intersect(words_of(lower), F.lit(vocabulary))).alias("word"))
               .groupBy("word").count().collect())  # a row for each word of the notices at most
    frequency = {row["word"]: row["count"] for row in counted}

    ordered = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))

    wanted = []
    for label, sentences in notices.items():
        for sentence in sentences:
            words = sorted(set(sentence.split()), key=ordered.index)
            needed = math.ceil(threshold * len(words) - 1e-9)
            span = 2 * len(sentence.split())
            wanted += [(word, label, words, needed, span) for word in words[: len(words) - needed + 1]]
    notice_words = F.broadcast(texts.sparkSession.createDataFrame(
        wanted, "word string, label string, notice array<string>, needed int, span int"))

    rare = "|".join(sorted({row[0] for row in wanted}))
    common = F.size(F.array_intersect("words", "notice"))
    most = F.when(common >= F.col("needed"), most_common(F.col("sentence"), F.col("notice"), F.col("span")))
    return (texts.where(F.col("text").rlike(f"(?i)(?<!{WITHIN})({rare})(?!{WITHIN})"))
            .select("doc_id", F.explode(F.split(lower, SENTENCE_END)).alias("sentence"))
            .select("doc_id", "sentence", F.array_intersect(F.lit(ordered), words_of(F.col("sentence"))).alias("words"))
            .select("doc_id", "sentence", "words", F.posexplode("words").alias("place", "word")).join(notice_words, "word")
            .where(F.size("words") - F.col("place") >= F.col("needed"))
            .select("doc_id", "label", most.alias("common"), "needed", F.size("notice").alias("all"))
            .where("common >= needed").groupBy("doc_id", "label").agg(F.max(F.col("common") / F.col("all")).alias("share")))


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES,
                  threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document its number of words, the places of set phrases, and all licence labels.

    `n_base` counts the places where a phrase's words stand together, `first_word` and `last_word`
    are the least and largest word number there (from 0, null without any), and `base_labels` the
    phrases' labels. `labels` adds those of notices that a sentence repeats by `threshold` or more.
    Both are sorted lists. `score` is 1 with a phrase, else the best match, and 0 without one. Null
    text counts as empty. Ids are taken to be unique; rows that repeat one get the labels of all.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    matches = (matching_notices(texts, notices, threshold).groupBy("doc_id")
               .agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))

    found = texts.select("doc_id", "text", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    places = [phrase_places(F.col("text"), F.col("n_words"), phrase) for phrase in phrases]
    found = found.select("doc_id", "n_words", *(place.alias(f"p{i}") for i, place in enumerate(places)))
    names = [f"p{i}" for i in range(len(phrases))]
    labels = F.array(*(F.when(F.col(name).isNotNull(), F.lit(label)) for name, label in zip(names, phrases.values())))
    found = found.select(
        "doc_id", "n_words", sum(F.coalesce(F.col(f"{name}.n"), F.lit(0)) for name in names).cast("long").alias("n_base"),
        F.array_min(F.array(*(f"{name}.first" for name in names))).alias("first_word"),
        F.array_max(F.array(*(f"{name}.last" for name in names))).alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(labels))).alias("base_labels"))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return found.join(matches, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
        F.array_sort(F.array_union("base_labels", more)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
