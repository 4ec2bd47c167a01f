"""Formatting preference pairs for training.

A preference pair is two conversations that begin alike, one preferred over
the other.  The turns they share from the start are rendered once, as the
prompt.  What follows differs and becomes two completions, each with a mask
saying which characters the model is to learn: the assistant's words, not the
user's turns or the role headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_OPEN, TURN_CLOSE = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_PART = "struct<text:string,mask:array<struct<start:bigint,end:bigint>>>"


def turns_of(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its key and its turns in order.

    Repeated rows of a turn count once.  Of different texts under one turn
    number all stay, in order of role and text.  Null roles and texts are empty.
    """
    turn = F.struct(F.col("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return (conversations.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.array_sort(F.collect_set(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_OPEN), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(TURN_CLOSE + "\n"))), "")


def _masked(turns: Column) -> Column:
    """The rendered turns, and the ranges (code points, end exclusive) to learn.

    The closing mark is learned with the text, so that the model learns to stop.
    """
    def lengths(turn: Column) -> Column:
        return F.length(_header(turn)) + F.length(turn["text"]) + len(TURN_CLOSE) + 1

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_header(turn))
        span = F.struct(start.alias("start"), (start + F.length(turn["text"]) + len(TURN_CLOSE)).alias("end"))
        mask = F.when(turn["role"] == LEARNED_ROLE, F.concat(state["mask"], F.array(span))).otherwise(state["mask"])
        return F.struct((state["at"] + lengths(turn)).alias("at"), mask.alias("mask")).cast(state_type)

    state_type = "struct<at:bigint,mask:array<struct<start:bigint,end:bigint>>>"
    start = F.struct(F.lit(0).alias("at"), F.array().alias("mask")).cast(state_type)
    return F.struct(_rendered(turns).alias("text"), F.aggregate(turns, start, step, lambda s: s["mask"]).alias("mask"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render ``pairs`` (chosen, rejected: arrays of (role, text) turns).

    Adds shared_turns, prompt, and per side the completion text and its mask
    ranges.  Where one conversation continues the other, the shorter side's
    completion is empty; null conversations count as having no turns.  Other
    columns pass through.
    """
    turns = lambda side: F.coalesce(F.col(side), F.array().cast("array<struct<role:string,text:string>>"))
    both = F.zip_with(turns("chosen"), turns("rejected"), lambda a, b: a.eqNullSafe(b) & a.isNotNull())
    first_difference = F.array_position(both, False)
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(F.size(both)).cast("int")
    rest = lambda side: F.slice(turns(side), F.col("shared_turns") + 1, F.greatest(F.size(turns(side)), F.lit(1)))
    taken = ("chosen", "rejected")
    return (pairs.withColumn("shared_turns", shared)
            .withColumn("prompt", _rendered(F.slice(turns("chosen"), 1, F.col("shared_turns"))))
            .withColumns({f"_{side}": _masked(rest(side)) for side in taken})
            .withColumns({f"{side}_{part}": F.col(f"_{side}")[part] for side in taken for part in ("text", "mask")})
            .drop(*taken, *(f"_{side}" for side in taken)))
