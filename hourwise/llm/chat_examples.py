"""Formats conversations and expands every assistant turn into an example.

An example is the conversation up to and including one assistant turn, and only
that reply is trainable. Examples of one conversation share their beginnings, so
the formatted turns are stored once and an example names the turns it covers;
``example_texts`` writes them out.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that common chat templates and tokenizers give a special meaning.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    """Put one backslash after the first character of every control string, and
    one more where backslashes stand there already, so that ``unescape`` can tell."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", r"$1$2$3")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``turns``, the formatted turns in order, and
    ``examples``, an array of (example, reply): example number and the place of
    its trainable turn in ``turns``, both from 0.

    Rows sort by turn, then role and text, with nulls first; repeated rows stay.
    A null role or text counts as empty. Without an assistant turn a
    conversation has no examples. A null ``conv_id`` is a conversation too.
    """
    rows = conversations.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"),
    )
    wrap = lambda r: F.concat(F.lit(START), escape(r["role"]), F.lit(SEPARATOR), escape(r["text"]), F.lit(END))
    replies = F.filter(F.transform("_rows", lambda r, i: F.when(r["role"] == "assistant", i)), lambda i: i.isNotNull())
    return (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("row")).alias("_rows"))
        .select(
            "conv_id",
            F.transform("_rows", wrap).alias("turns"),
            F.transform(replies, lambda reply, k: F.struct(k.alias("example"), reply.alias("reply"))).alias("examples"),
        )
    )


def read_turn(turn: Column) -> tuple[Column, Column]:
    """Role and text of a formatted turn, as they were before formatting."""
    inner = F.substring(turn, len(START) + 1, F.length(turn) - len(START) - len(END))
    return unescape(F.substring_index(inner, SEPARATOR, 1)), unescape(F.substring_index(inner, SEPARATOR, -1))


def example_texts(formatted: DataFrame) -> DataFrame:
    """One row per example: ``context``, all turns before the reply and the
    reply's opening marks; ``reply``, the only trainable text; ``closing``."""
    turn = F.get("turns", F.col("e.reply"))
    opening = F.concat(F.substring_index(turn, SEPARATOR, 1), F.lit(SEPARATOR))
    return formatted.select("conv_id", "turns", F.explode("examples").alias("e")).select(
        "conv_id",
        "e.example",
        F.concat(F.array_join(F.slice("turns", F.lit(1), F.col("e.reply")), ""), opening).alias("context"),
        F.substring_index(F.substring(turn, F.lit(1), F.length(turn) - len(END)), SEPARATOR, -1).alias("reply"),
        F.lit(END).alias("closing"),
    )
