"""Quality rules for documents, with a stricter hand for hosts that often break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthkit.llm.tables import small_if_counted
from depthkit.session import kept

WHITE = r"[\x20\x09-\x0D]"
#: Words of a run that counts as repeated.
RUN = 8
#: Rules that a page may break now and then; a document breaks one if its measure is over the limit.
SYMBOLS_PER_WORD, REPEATED_LINES, SHORTEST_WORDS, LONGEST_WORDS = 0.1, 0.3, 2.0, 14.0
#: Share of a host's documents that break a rule from which the host is held to be bad.
BAD_HOST = 0.5


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts of words, their characters, symbols, repeated lines and words in repeated runs, by document.

    Null text counts as empty. The counts are taken in steps, since each array serves several of them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col), F.lit("")).alias("host"),
                       F.array_remove(F.split(text, WHITE + "+"), "").alias("words"),
                       F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\x0c\r")) != "").alias("lines"))
    rows = rows.select(
        "doc_id", "host", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > RUN, F.transform(
            F.sequence(F.lit(1), F.size("words") - (RUN - 1)), lambda i: F.xxhash64(F.slice("words", i, RUN)))).alias("runs"))
    rows = rows.withColumn("again", F.when(F.size("runs") > F.size(F.array_distinct("runs")), F.array_sort(
        F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("i"))))))
    rows = rows.withColumn("starts", F.array_sort(F.transform(F.filter(
        F.transform("again", lambda x, k: F.struct(
            x["i"].alias("i"), (F.coalesce(F.get("again", k - 1)["run"] == x["run"], F.lit(False))
                                | F.coalesce(F.get("again", k + 1)["run"] == x["run"], F.lit(False))).alias("twice"))),
        lambda x: x["twice"]), lambda x: x["i"])))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, i: F.struct((i + RUN).alias("end"), (done["words"] + i + RUN - F.greatest(i, done["end"])).alias("words")),
        lambda done: done["words"])
    return rows.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines",
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def shrunk_hosts(rows: DataFrame) -> DataFrame:
    """Each host's share of documents that break a rule, drawn towards the usual share.

    The shares of all hosts give a beta prior by their mean and their spread beyond chance. A host
    with few documents stays near the mean; one with many keeps its own share.
    """
    hosts = kept(rows.groupBy("host").agg(F.count("*").alias("n"), F.sum((F.col("broken") > 0).cast("long")).alias("bad")))
    share = F.col("bad") / F.col("n")
    mean, spread, chance = hosts.agg(F.avg(share), F.var_pop(share), F.avg(1 / F.col("n"))).first()
    mean = mean or 0.0
    beyond = max((spread or 0.0) - mean * (1 - mean) * (chance or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / beyond - 1, 1.0)
    return hosts.select("host", ((F.col("bad") + mean * strength) / (F.col("n") + strength)).alias("host_share"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The measures of each document, `base_failed`, its host's share of bad documents, and `kept`.

    A document fails outright with under 20 words, or with over 30 % of its words in repeated runs.
    Else it may break softer rules: on symbols, repeated lines and word length. It is rejected if it
    breaks two of them, or one while its host is a bad one. Three times the symbols break two. A
    document that breaks none is kept, whatever its host. Null text counts as empty, and documents without a host share one. Repeated
    rows give a row each, and other columns are ignored.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    rules = [F.col("n_symbols") > SYMBOLS_PER_WORD * words, F.col("n_symbols") > 3 * SYMBOLS_PER_WORD * words,
             F.col("n_dup_lines") > REPEATED_LINES * F.col("n_lines"),
             ~(F.col("word_chars") / words).between(SHORTEST_WORDS, LONGEST_WORDS)]
    rows = kept(measured(docs, id_col, text_col, host_col)
                .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
                .withColumn("broken", F.col("base_failed").cast("int") + sum(rule.cast("int") for rule in rules)))
    hosts = small_if_counted(kept(shrunk_hosts(rows)))
    rejected = F.col("base_failed") | (F.col("broken") > 1) | (F.col("broken") > 0) & (F.col("host_share") > BAD_HOST)
    return rows.join(hosts, "host").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~rejected).alias("kept"), "host_share")
