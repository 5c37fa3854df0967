"""Preference pairs as one prompt and two masked completions.

A pair holds a chosen and a rejected conversation. The turns that both begin with are rendered
once, as the prompt. What follows becomes two completions, each a list of text segments that
say whether a model is trained on them: assistant turns are, their headers and all other turns
are not.

Defined results for odd input: copies of a turn count once; a null role is rendered as
``user`` and a null text as an empty one; where one conversation is the beginning of the other,
its completion has no segments; a null conversation has no turns; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, TURN_END = "<|{}|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order. One conversation is one training sample, so it
    fits a row."""
    return turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))


def _common_turns(a: Column, b: Column) -> Column:
    """Length of the longest common beginning, by role and text."""
    same = F.zip_with(a, b, lambda x, y: x.isNotNull() & y.isNotNull()
                      & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(same)).cast("int")


def _segments(turn: Column) -> Column:
    role = F.coalesce(turn["role"], F.lit("user"))
    header, body = F.format_string(HEADER.format("%s"), role), F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))
    segment = lambda text, trained: F.struct(text.alias("text"), F.lit(trained).alias("trained"))
    return (F.when(role == TRAINED_ROLE, F.array(segment(header, False), segment(body, True)))
            .otherwise(F.array(segment(F.concat(header, body), False))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace the two columns of turns by completions; add ``prompt`` and ``prompt_turns``."""
    a, b = (F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType)) for c in (chosen, rejected))
    rest = lambda turns: F.flatten(F.transform(F.slice(turns, F.col("prompt_turns") + 1, F.greatest(F.size(turns), F.lit(1))), _segments))
    prompt = F.flatten(F.transform(F.slice(a, F.lit(1), F.col("prompt_turns")), _segments))
    return (pairs.withColumn("prompt_turns", _common_turns(a, b))
            .withColumn("prompt", F.array_join(F.transform(prompt, lambda s: s["text"]), ""))
            .withColumns({chosen: rest(a), rejected: rest(b)}))
