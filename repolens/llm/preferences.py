"""Preference pairs for training: one shared prompt, two masked completions.

A pair is two versions of a conversation, one preferred. The turns that both
begin with are rendered once, as the prompt. What follows becomes a completion
on each side, cut into segments that say whether they are trained on: the
assistant's words and end marks are, other turns and all headers are masked.

Everything is SQL expressions; a conversation's turns meet in one row, because
the result is one training example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order.

    Rows repeated verbatim count once. A NULL text is empty, a NULL role is
    the user's, and turns without a number come first, by role and text.
    """
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("user")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    rows = turns.select(F.col("conv_id").alias("conv_id"), turn.alias("turn")).where("conv_id is not null")
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_set("turn")).alias(name))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def _segments(turns: Column) -> Column:
    """Rendered turns as segments with their training mask."""
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(_header(t), F.lit(False)), segment(F.concat(t["text"], F.lit(END)), t["role"] == "assistant")
    )))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Format preferred and rejected versions of conversations as training pairs.

    Both inputs have ``conv_id, turn, role, text``; conversations in only one
    of them have no pair and are left out. Returns ``conv_id``, the number of
    ``shared_turns``, ``prompt``, and ``chosen`` and ``rejected`` as arrays of
    ``(text, trained)``. If one version is the beginning of the other, its
    completion is empty.
    """
    pairs = _conversations(chosen, "good").join(_conversations(rejected, "bad"), "conv_id")
    same = F.zip_with("good", "bad", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    different = F.array_position(same, False).cast("int")
    pairs = pairs.withColumn("shared", F.when(different == 0, F.size("good")).otherwise(different - 1))
    rest = lambda turns: _segments(F.slice(turns, F.col("shared") + 1, F.greatest(F.size(turns) - F.col("shared"), F.lit(0))))
    shown = F.transform(F.slice("good", F.lit(1), F.col("shared")), lambda t: F.concat(_header(t), t["text"], F.lit(END)))
    return pairs.select(
        "conv_id", F.col("shared").alias("shared_turns"), F.array_join(shown, "").alias("prompt"),
        rest("good").alias("chosen"), rest("bad").alias("rejected"),
    )
