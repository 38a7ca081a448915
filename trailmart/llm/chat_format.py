"""Chat conversations as training text, with the parts that the model should learn to write.

The turns of a conversation are collected, sorted and merged into messages of one
role each, and written with control strings around them. The same strings inside
a text are escaped, so the turns can be read back exactly. Everything is built
from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_START, MESSAGE_END = "<|im_start|>", "<|im_end|>\n"
# Between the turns of one message, and for a line break inside a role.
TURN_BREAK, ROLE_LINE_BREAK = "<|im_sep|>", "<|im_line|>"


def escape(text: Column) -> Column:
    """``text`` without ``<|``: a backslash more stands between any ``<``, backslashes and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, segments`` from turns with ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, then role and text, nulls first. A null role
    or text counts as an empty one; rows with a null ``conv_id`` form a
    conversation of their own, and repeated rows stay. ``segments`` cuts
    ``formatted`` into parts of ``text``; those with ``learn`` true are the
    texts of ``learned_role``, one per turn, without any control string.
    """
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    role_at = lambda i: F.get("turns", i)["role"]
    # Places, from 0, where a message begins; the end of all turns closes the last one.
    begins = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role_at(i) != role_at(i - 1)))
    rows = rows.withColumn("begins", begins)
    ends = F.concat(F.slice("begins", 2, F.size("begins")), F.array(F.size("turns")))
    messages = F.zip_with("begins", ends, lambda a, b: F.slice("turns", a + 1, b - a))
    plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("learn"))

    def segments(message: Column) -> Column:
        role = F.get(message, F.lit(0))["role"]
        header = F.concat(F.lit(MESSAGE_START), F.regexp_replace(escape(role), "\n", ROLE_LINE_BREAK), F.lit("\n"))
        texts = F.transform(message, lambda turn, i: F.array(
            plain(F.when(i == 0, header).otherwise(TURN_BREAK)),
            F.struct(escape(turn["text"]).alias("text"), (role == learned_role).alias("learn"))))
        return F.concat(F.flatten(texts), F.array(plain(F.lit(MESSAGE_END))))

    rows = rows.select("conv_id", F.flatten(F.transform(messages, segments)).alias("segments"))
    return rows.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of ``role`` and ``text`` in order."""

    def message_turns(message: Column) -> Column:
        role = unescape(F.regexp_replace(F.substring_index(message, "\n", 1), r"<\|im_line\|>", "\n"))
        body = F.regexp_replace(F.regexp_replace(message, r"\A[^\n]*\n", ""), r"<\|im_end\|>\n\z", "")
        return F.transform(F.split(body, r"<\|im_sep\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    messages = F.split(formatted, r"<\|im_start\|>")
    # What stands before the first message is empty.
    return F.flatten(F.transform(F.slice(messages, 2, F.size(messages)), message_turns))
