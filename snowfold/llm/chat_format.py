"""Preference pairs for training: one prompt and two masked completions.

A chosen and a rejected conversation usually share their first turns. These are rendered once, as
the prompt; what differs becomes two completions in which only the assistant's turns are learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def render(turn: Column) -> Column:
    """A turn as text: its role in a marker, its words, and an end marker."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def conversations(turns: DataFrame, key: str, name: str) -> DataFrame:
    """One row a conversation: its turns in order. A row that is repeated in full counts once."""
    turn = F.struct(F.col("turn"), F.col("role"), F.col("text"))
    return turns.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("k")).agg(F.array_sort(F.collect_set(turn)).alias(name))


def format_preferences(chosen: DataFrame, rejected: DataFrame, *, key: str = "conv_id") -> DataFrame:
    """(key, prompt, chosen, rejected, prompt_turns) for every key that both tables hold.

    The tables have a row for each turn: key, turn, role, text. ``prompt`` is the longest common
    prefix of turns; ``chosen`` and ``rejected`` are the remaining turns as (text, learned). Equal
    conversations have empty completions. A null role is "unknown", a null text is empty, and turns
    without a key belong to no pair.
    """
    pairs = conversations(chosen, key, "a").join(conversations(rejected, key, "b"), "k")
    same = F.zip_with("a", "b", lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    first_difference = F.array_position(F.transform(same, lambda s: F.coalesce(s, F.lit(False))), F.lit(False)).cast("int")
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(F.size("a"))
    segment = lambda t: F.struct(render(t).alias("text"), F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False)).alias("learned"))
    rest = lambda turns: F.transform(F.slice(turns, F.col("shared") + 1, F.size(turns)), segment)
    return pairs.withColumn("shared", shared).select(
        F.col("k").alias(key),
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("shared")), render), "").alias("prompt"),
        rest(F.col("a")).alias("chosen"),
        rest(F.col("b")).alias("rejected"),
        F.col("shared").alias("prompt_turns"),
    )
