"""Training rows from pairs of a chosen and a rejected conversation.

Both conversations of a pair usually start alike.  Their longest common run of first turns
is rendered once, as the prompt; what follows on each side is a completion.  A completion
comes with the spans of the assistant's words: only these are to be learnt, the rest is
masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.tables import let

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"


def _opening(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(TURN_END))), "")


def _learnt(turns: Column) -> Column:
    """Where the assistant's words and their end mark stand in the rendered turns, as (start, end)."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        first = state["at"] + F.length(_opening(t))
        last = first + F.length(t["text"]) + len(TURN_END)
        span = F.array(F.struct(first.alias("start"), last.alias("end")))
        spans = F.when(t["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(last.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair of ``turns(pair_id, side, turn, role, text)``; ``side`` is ``chosen`` or ``rejected``.

    Returns ``pair_id``, ``common_turns``, ``prompt``, the completions ``chosen`` and ``rejected``
    and their spans ``chosen_learnt`` and ``rejected_learnt`` (characters, end exclusive).

    Null roles and texts count as empty.  A repeated row counts once; turns with equal
    numbers go by role, then text.  Where a side is missing or both are equal, the
    completion is empty; other values of ``side`` are ignored.
    """
    filled = turns.select("pair_id", "side", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    of_side = {
        side: F.sort_array(F.collect_set(F.when(F.col("side") == side, F.struct("turn", "role", "text")))).alias(side)
        for side in ("chosen", "rejected")
    }
    pairs = filled.where(F.col("side").isin(*of_side)).groupBy("pair_id").agg(*of_side.values())

    def same(a: Column, b: Column) -> Column:
        return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])

    differs = F.zip_with("chosen", "rejected", lambda a, b: ~same(a, b))
    common = let(differs, lambda d: F.when(F.array_contains(d, True), F.array_position(d, True) - 1).otherwise(F.size(d)))
    pairs = pairs.withColumn("common", common.cast("int"))
    rest = {side: F.slice(side, F.col("common") + 1, F.greatest(F.size(side), F.lit(1))) for side in of_side}
    return pairs.select(
        "pair_id", F.col("common").alias("common_turns"), _rendered(F.slice("chosen", 1, F.col("common"))).alias("prompt"),
        *[_rendered(r).alias(side) for side, r in rest.items()], *[_learnt(r).alias(f"{side}_learnt") for side, r in rest.items()])
