"""Preference pairs of conversations, formatted for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "<|{}|>\n"
END = "<|end|>\n"


def _turns(side: DataFrame, name: str) -> DataFrame:
    """One row per pair with its turns in order; ties of a turn number go by role and text."""
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return side.groupBy("pair_id").agg(F.array_sort(F.collect_list(turn)).alias(name))


def _rendered(turns: Column) -> Column:
    start, end = HEADER.split("{}")
    parts = F.transform(turns, lambda t: F.concat(F.lit(start), t["role"], F.lit(end), t["text"], F.lit(END)))
    return F.array_join(parts, "")


def _segments(turns: Column) -> Column:
    """Pieces of a completion in order; only what the assistant says is trained on."""
    start, end = HEADER.split("{}")
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(F.concat(F.lit(start), t["role"], F.lit(end)).alias("text"), F.lit(False).alias("train")),
                F.struct(F.concat(t["text"], F.lit(END)).alias("text"), (t["role"] == "assistant").alias("train")),
            ),
        )
    )


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair of a chosen and a rejected conversation.

    Both tables have the columns ``pair_id, turn, role, text``; others are
    ignored.  The longest run of equal turns from the start is the prompt and
    is rendered once.  What follows in each is its completion, as a list of
    segments ``(text, train)`` whose concatenation is the rendered text; the
    mask ``train`` is set for the assistant's words and their end mark.

    Turns are compared by role and text, so gaps in the numbering don't matter.
    A null role reads ``unknown``, a null text is empty, and rows with a null
    pair id are left out, as are pairs with one side only.  A pair of equal
    conversations has empty completions.
    """
    pairs = _turns(chosen, "chosen").join(_turns(rejected, "rejected"), "pair_id")
    same = F.zip_with(
        "chosen", "rejected",
        lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)),
    )
    shared = F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)).cast("int") - 1
    after = lambda side: F.slice(side, F.col("n_shared") + 1, F.size(side))
    return pairs.withColumn("n_shared", shared).select(
        "pair_id",
        F.col("n_shared").alias("prompt_turns"),
        _rendered(F.slice("chosen", 1, F.col("n_shared"))).alias("prompt"),
        _segments(after("chosen")).alias("chosen"),
        _segments(after("rejected")).alias("rejected"),
    )
