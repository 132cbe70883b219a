"""Chat formatting with one training example per reply.

Prefix-target expansion: every assistant turn becomes an example of its own, with all
turns before it as context and only that reply trainable. Turns after the last reply
form one more example with an empty mask, so that a conversation can be read back whole.

A turn is written as ``<|turn|>role``, a line break, its text and ``<|end|>``. Every ``<``
inside roles and texts becomes ``<.`` (and a line break in a role ``<n``), so no text can
hold a control string, of this template or another that starts with ``<``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"


def _escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<"), F.lit("<."))


def _unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<."), F.lit("<"))


def chat_examples(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_chars, complete), one row per assistant turn.

    ``loss_start`` (from 0) and ``loss_chars`` bound the trainable part of ``text`` in code
    points; ``complete`` marks the conversation's longest example, which holds all its
    turns. Turns are ordered by number, and by role and text where numbers repeat; repeated
    rows are turns too. Null roles and texts count as empty; rows with a null conversation
    id form one conversation. Turns of one conversation meet in one row, as its examples do
    in any training run.
    """
    role = F.replace(_escaped(F.col(role_col)), F.lit("\n"), F.lit("<n"))
    head = F.concat(F.lit(TURN), role, F.lit("\n"))
    turn = F.struct(
        F.col(turn_col).alias("turn"), head.alias("head"), _escaped(F.col(text_col)).alias("text"),
        F.coalesce(F.col(role_col) == "assistant", F.lit(False)).alias("reply"),
    )
    whole = conversations.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    n = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | F.get("turns", i - 1)["reply"])
    each = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))

    last = F.get("turns", F.col("end") - 1)
    before = F.transform(
        F.slice("turns", F.lit(1), F.col("end") - 1), lambda t: F.concat(t["head"], t["text"], F.lit(END))
    )
    each = each.select(
        "conv_id", "example", last.alias("last"), (F.col("end") == n).alias("complete"),
        F.concat(F.array_join(before, ""), last["head"]).alias("prompt"),
    )
    return each.select(
        "conv_id", "example", F.concat("prompt", "last.text", F.lit(END)).alias("text"),
        F.length("prompt").alias("loss_start"),
        F.when(F.col("last.reply"), F.length("last.text")).otherwise(0).alias("loss_chars"), "complete",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    turns = F.slice(F.split(text, r"<\|end\|>"), 1, F.size(F.split(text, r"<\|end\|>")) - 1)

    def parsed(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = F.substr(turn, F.length(role) + 2)
        name = F.substr(role, F.lit(len(TURN) + 1))
        return F.struct(
            _unescaped(F.replace(name, F.lit("<n"), F.lit("\n"))).alias("role"), _unescaped(body).alias("text")
        )

    return F.transform(turns, parsed)


def examples_digest(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts: (conv_id,
    n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)."""
    turns = F.when(F.col("complete"), read_turns(F.col("text")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = _unescaped(F.substr(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.select("conv_id", "example", turns.alias("turns"), loss.alias("loss"), F.length("text").alias("chars"))
    read = read.select(
        "conv_id", F.size("turns").alias("n"), F.sha2(F.array_join(lines, ""), 256).alias("digest"),
        F.struct("example", "loss").alias("loss"), "chars",
    )
    whole = read.groupBy("conv_id").agg(
        F.max("n").cast("long").alias("n_turns"), F.max("digest").alias("turns_sha256"),
        F.array_join(F.array_sort(F.collect_list("loss"))["loss"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return whole.select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
