"""Chat formatting with built-in expressions only.

A conversation's turns are collected, sorted and written with control strings
around them. Adjacent turns of one role share a block. Control strings that
occur inside a text are escaped, and the escape can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Break up every ``<|``: one more backslash between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _one_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _lines(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id with ``segments`` and ``formatted``, one row per conversation.

    ``segments`` holds the formatted text in pieces, each marked whether a model
    learns from it; only the texts of assistant turns are. Null roles and texts
    count as empty; turns with equal numbers go by role and text; repeated rows
    are turns of their own. A conversation becomes one value, so all its turns
    meet in one row.
    """
    collected = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        opened = F.concat(F.lit(START), _one_line(turn["role"]), F.lit("\n"))
        head = (F.when(i == 0, opened)
                .when(F.col("turns")[i - 1]["role"] == turn["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opened)))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("learned")),
                       F.struct(escape(turn["text"]).alias("text"),
                                (turn["role"] == LEARNED_ROLE).alias("learned")))

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))
    return (collected
            .select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), closing).alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation: an array of role and text."""
    blocks = F.split(formatted, r"<\|im_start\|>")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.regexp_replace(block, r"(?s)^[^\n]*\n|<\|im_end\|>\n$", ""), r"<\|im_next\|>")
        return F.transform(texts, lambda t: F.struct(_lines(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def learned_text(segments: Column) -> Column:
    """All text that a model learns from, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]),
                                    lambda s: unescape(s["text"])), "")


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations."""
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            learned_text(F.col("segments")).alias("learned"))
    written = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
