"""Conversations as training texts, one for each assistant turn.

Every assistant turn becomes an example of its own: all preceding turns are
context and only that reply is trained on.  A turn reads ``<s>role``, a line
break, its text, a line break and ``</s>``.  Control strings inside a text get a
backslash in front, which reading back takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that templates and tokenizers may take for control tokens.
CONTROL = r"(<s>|</s>|\[/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def _role_line(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_chars`` and ``complete``.

    Takes rows of ``conv_id``, ``turn``, ``role`` and ``text`` in any order; each
    row is a turn, repeated rows too, and equal turn numbers go by role and text.
    A null role or text counts as empty.  The reply is the ``loss_chars`` code
    points from the 0-based ``loss_start`` on, escapes included.  ``example`` is
    the number of turns it holds, and ``complete`` marks the one that holds all.
    If others speak last, one more example keeps the whole conversation and
    trains on nothing (``loss_start`` is null).
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == "assistant").alias("reply"),
        F.transform("turns", lambda t: F.concat(F.lit("<s>"), _role_line(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit("\n</s>"))).alias("parts"))
    examples = written.select("conv_id", "reply", "parts", F.explode(F.expr(
        "filter(sequence(1, size(parts)), i -> reply[i - 1] or i = size(parts))")).alias("example"))
    return examples.select(
        "conv_id", "example", F.expr("array_join(slice(parts, 1, example), '')").alias("text"),
        F.expr("reply[example - 1]").alias("trained"), F.expr("char_length(parts[example - 1])").alias("last"),
        (F.col("example") == F.size("parts")).alias("complete"),
    ).select(
        "conv_id", "example", "text",
        F.when(F.col("trained"), F.char_length("text") - F.col("last") + len("<s>assistant\n")).alias("loss_start"),
        F.when(F.col("trained"), F.col("last") - len("<s>assistant\n\n</s>")).otherwise(0).alias("loss_chars"), "complete")


def turns_of(text: Column) -> Column:
    """The ``(role, text)`` structs that a formatted text was made of."""
    pieces = F.filter(F.split(text, r"(?<!\\)</s>", -1), lambda p: p != "")
    inner = F.transform(pieces, lambda p: F.substring(p, F.lit(4), F.char_length(p) - 4))
    line = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(inner, lambda p: F.struct(
        F.replace(F.replace(unescaped(line(p)), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\")).alias("role"),
        unescaped(F.substring(p, F.char_length(line(p)) + 2, F.char_length(p))).alias("text")))


def example_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each conversation's examples, as counts and digests."""
    read = chat_examples(conversations).select(
        "conv_id", "example", F.char_length("text").cast("long").alias("chars"),
        F.when(F.col("loss_start").isNotNull(), unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))).alias("reply"),
        F.when(F.col("complete"), turns_of(F.col("text"))).alias("turns"))
    whole = read.select("conv_id", "example", "chars", "reply", F.size("turns").alias("n_turns"), F.sha2(F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))), lambda r: r["reply"]), "")
    return whole.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), replies.alias("loss"), F.sum("chars").alias("formatted_chars"),
    ).select("conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
