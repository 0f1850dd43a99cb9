"""Preference pairs as one prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|", "|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"
_MASK = "array<struct<start:int,end:int>>"


def _turn(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit(MIDDLE), turn["text"], F.lit(END))


def _mask(turns: Column) -> Column:
    """Code point ranges of the learned parts: the text and end mark of each assistant turn."""
    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["role"]) + len(START) + len(MIDDLE)
        end = start + F.length(turn["text"]) + len(END)
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == LEARNED_ROLE, F.concat(done["mask"], own)).otherwise(done["mask"]).alias("mask"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(_MASK).alias("mask")), add, lambda done: done["mask"])


def preference_pairs(turns: DataFrame) -> DataFrame:
    """One row per pair: the shared prompt and what each conversation adds to it.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role``
    and ``text``.  The longest common prefix of turns, equal in role and text, is
    rendered once as ``prompt``; the rest of each side becomes ``chosen`` and
    ``rejected`` with ``chosen_mask`` and ``rejected_mask``, the code point ranges that
    count for the loss (assistant turns only).  ``n_shared`` counts prompt turns.

    Repeated rows count once; turns with equal numbers go by role, then text.  A
    null role reads as ``user`` and a null text as empty.  A missing side is an empty
    conversation, and conversations that are equal throughout leave two empty
    completions.  Rows without pair_id or with another side are ignored.
    """
    clean = turns.where("pair_id is not null").select(
        "pair_id", "side", F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("own"))
    side = {s: F.transform(F.sort_array(F.collect_set(F.when(F.col("side") == s, F.col("own")))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
            for s in ("chosen", "rejected")}
    pairs = clean.where(F.col("side").isin(*side)).groupBy("pair_id").agg(*(turns.alias(s) for s, turns in side.items()))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_other = F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False))
    pairs = pairs.withColumn("n_shared", (first_other - 1).cast("int"))
    rest = {s: F.slice(s, F.col("n_shared") + 1, F.size(s)) for s in side}
    pairs = pairs.select("pair_id", "n_shared", F.slice("chosen", 1, F.col("n_shared")).alias("shared"), *(r.alias(s) for s, r in rest.items()))
    render = {s: F.array_join(F.transform(s, _turn), "").alias(name) for s, name in (("shared", "prompt"), ("chosen", "chosen"), ("rejected", "rejected"))}
    return pairs.select("pair_id", "n_shared", *render.values(), *(_mask(F.col(s)).alias(f"{s}_mask") for s in side))
