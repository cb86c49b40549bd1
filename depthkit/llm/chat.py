"""Rebuilds conversations from event logs and renders them as training text with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template. Each begins with "<|", which texts can't after escaping.
START, ROLE_END, END = "<|start|>", "<|text|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    """Puts one more backslash between "<" and "|", so that no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation, as `messages` of role and text in order.

    An event belongs to message `message` of conversation `conv_id`, in the order of `seq`. "open"
    gives the message's role, "delta" adds its text, "edit" replaces all text so far, "regenerate"
    drops it, and "delete" removes the message until a later "open". Messages keep the order of their
    first event. Events of other kinds change nothing, null text counts as empty, a repeated event
    counts once, and a message without a role has an empty one. Other columns are ignored.

    Messages are folded before conversations are put together, so a long stream of deltas is shared
    out by message and only final texts meet in one row.
    """
    seq, kind = F.col("seq"), F.col("kind")
    from_here = F.coalesce("from_here", F.lit(-2**63))
    messages = (
        events.select("conv_id", "message", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
        .groupBy("conv_id", "message").agg(
            F.min("seq").alias("first"), F.max_by("role", F.when(kind == "open", seq)).alias("role"),
            F.max(F.when(kind.isin("edit", "regenerate"), seq)).alias("from_here"),
            F.max(F.when(kind == "open", seq)).alias("opened"), F.max(F.when(kind == "delete", seq)).alias("deleted"),
            F.array_sort(F.collect_list(F.when(kind.isin("edit", "delta"), F.struct("seq", "text")))).alias("parts"))
        .where("deleted is null or opened > deleted")
        .select("conv_id", "first", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(
            F.filter("parts", lambda part: part["seq"] >= F.greatest(from_here, F.coalesce("deleted", F.lit(-2**63)))),
            lambda part: part["text"]), "").alias("text")))
    return messages.groupBy("conv_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("first", "message", "role", "text"))),
        lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("messages"))


def render(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Each conversation's training text as `segments` in order, and whole as `formatted`.

    A segment's `loss` is true for the texts of `trained_role` alone; the marks between are read but
    not learned. `read_back` recovers the turns from `formatted`.
    """
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("messages", lambda m: F.array(
        segment(F.concat(F.lit(START), escaped(m["role"]), F.lit(ROLE_END)), F.lit(False)),
        segment(escaped(m["text"]), m["role"] == trained_role), segment(F.lit(END), F.lit(False)))))
    return (conversations.select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_back(rendered: DataFrame) -> DataFrame:
    """The turns that `formatted` holds, and `learned`: all text under the loss mask, without escapes."""
    def turn(part: Column) -> Column:
        role_and_text = F.split(part, F.lit(r"<\|text\|>"))
        return F.struct(*(unescaped(F.get(role_and_text, F.lit(i))).alias(name) for i, name in enumerate(("role", "text"))))

    parts = F.split(F.col("formatted"), r"(?:<\|end\|>\n)?<\|start\|>|<\|end\|>\n$")
    return rendered.select(
        "conv_id", F.transform(F.slice(parts, F.lit(2), F.size(parts) - 2), turn).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def digests(rendered: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what `read_back` finds: the turns, and the text that is learned."""
    return read_back(rendered).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
