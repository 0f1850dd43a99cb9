"""Mix sources to target weights from fixed-length blocks of words.

The documents of a source, in pseudorandom order, form one stream of words that
is packed into blocks.  A source whose target exceeds its size is drawn whole as
often as fits; the rest of its target comes from its blocks in the order of a
keyed permutation, the last one cut where the target is met.  All draws are dealt
to output slots by another keyed permutation, so the source counts of each output
shard are a multinomial draw given the sources' totals.  Positions follow from the
seed and the data by arithmetic: nothing is sorted to draw, and a rerun repeats
the mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchback.llm import texts
from touchback.llm.tables import stored, with_row_ids

SEED = 17
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
#: Each source is laid out in this many steps, so that none is ordered in one task.
LANES = 1024
_WORD = r"[^\x20\x09-\x0D]+"


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Keyed pseudorandom permutation of 0 .. size - 1, element by element.

    A four-round Feistel network permutes the next power of four; positions that
    land outside ``size`` are mapped again until they are inside.
    """
    place, size = index.astype(np.uint64), size.astype(np.uint64)
    half = np.ceil(np.log2(np.maximum(size, 2).astype(float)) / 2 + 1e-9).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    left = np.arange(len(place))
    while len(left):
        high, low, own = place[left] >> half[left], place[left] & mask[left], key.astype(np.uint64)[left]
        for turn in range(4):
            high, low = low, high ^ (texts.mix(low + texts.mix(own + np.uint64(turn))) & mask[left])
        place[left] = (high << half[left]) | low
        left = left[place[left] >= size[left]]
    return place.astype(np.int64)


@F.pandas_udf(T.LongType())
def _permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _cut(text: pd.Series, firsts: pd.Series, counts: pd.Series) -> pd.Series:
    """The parts of each text that begin with the given words and have so many."""
    def pieces(one: str, first: np.ndarray, count: np.ndarray) -> list[str]:
        raw = one.encode()
        starts, ends, _ = texts.word_bounds(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), texts.BLANKS)
        return [raw[starts[a]:ends[a + n - 1]].decode() for a, n in zip(first, count, strict=True)]
    return pd.Series([pieces(*row) for row in zip(text, firsts, counts, strict=True)], dtype=object)


def _targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int, block: int, seed: int) -> DataFrame:
    """One row per source: its target and how its draws meet it."""
    order, every = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    filled = Window.orderBy("level", "number")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("number", F.row_number().over(order) - 1).withColumn("weight", weight)
             .withColumn("cap", F.col("source_size") * most).withColumn("level", F.col("cap") / F.col("weight")))
    # Sources reach their caps in the order of cap by weight; the others share what is left by weight.
    spent = F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("even", (F.sum("source_size").over(every) * share - spent) / open_weight)
    reached = F.max(F.when(F.col("even") <= F.col("level"), F.col("even"))).over(every)
    table = table.withColumn("target", F.least(F.col("weight") * F.coalesce(reached, F.lit(0.0)), F.col("cap").cast("double")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    table = (table.withColumn("passes", whole.cast("long"))
             .withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
             .withColumn("blocks", F.ceil(F.col("source_size") / block)).where("blocks > 0")
             .withColumn("short", F.col("blocks") * block - F.col("source_size"))
             .withColumn("key", F.xxhash64(F.lit(seed), "number"))
             .withColumn("short_rank", _permuted(F.col("blocks") - 1, "blocks", "key")))
    past_short = F.col("rest") > (F.col("short_rank") + 1) * block - F.col("short")
    drawn = F.col("passes") * F.col("blocks") + F.ceil((F.col("rest") + F.when(past_short, F.col("short")).otherwise(0)) / block)
    return (table.withColumn("drawn", drawn)
            .withColumn("drawn_before", F.sum("drawn").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("drawn"))
            .withColumn("all_drawn", F.sum("drawn").over(every)))


def mixed_pieces(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                 block: int = BLOCK_WORDS, seed: int = SEED, with_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """The sources' targets, and every piece of a document that the mixture takes.

    ``documents`` needs ``doc_id``, ``text`` and ``source``.  Sources in code point
    order, null last, weigh ``weights`` in turn and share ``share`` times all words;
    no target exceeds ``most`` times its source's words, and the excess goes to the
    others by weight.  The first table has one row per source with words; the
    second has ``doc_id``, ``source``, ``shard``, ``slot``, ``at`` (first word's place in
    the block), ``words`` and, if asked for, ``text``.  A piece drawn twice is there
    twice; texts that are null or blank have none.
    """
    columns = ["doc_id", "source", "shard", "slot", "at", "words"]
    if not with_text:
        targets, pieces = _mixed(stored(_sized(documents), "sizes"), weights, share, most, block, seed)
        return targets, pieces.select(*columns)
    # Places are worked out for ids and sizes alone; then every text is read once and cut.
    rows = with_row_ids(documents.select("doc_id", "text", "source"))
    sized = stored(_sized(rows.select(F.col("row_id").alias("doc_id"), "source", "text")), "sizes")
    targets, pieces = _mixed(sized, weights, share, most, block, seed)
    places = pieces.groupBy(F.col("doc_id").alias("row_id")).agg(F.collect_list(F.struct("shard", "slot", "at", "first", "words")).alias("parts"))
    cut = rows.join(places, "row_id").withColumn("texts", _cut("text", "parts.first", "parts.words"))
    cut = cut.select("doc_id", "source", F.explode(F.arrays_zip("parts", "texts")).alias("p"))
    return targets, cut.select("doc_id", "source", "p.parts.*", F.col("p.texts").alias("text")).select(*columns, "text")


def _sized(documents: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", size.alias("size"))


def _mixed(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
           block: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    sized = sized.where("size > 0")
    lane = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(LANES))
    lanes = stored(sized.groupBy("source", lane.alias("lane")).agg(F.sum("size").alias("size")), "lanes")
    targets = stored(_targets(lanes, weights, share, most, block, seed), "targets")
    earlier = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, 0)
    steps = lanes.withColumn("lane_start", F.sum("size").over(earlier) - F.col("size")).drop("size")

    steps = steps.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    steps = steps.select("t.*", "lane", "lane_start")
    inside = Window.partitionBy("source", "lane").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
    start = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    laid = sized.withColumn("lane", lane).withColumn("start", start).alias("d")
    laid = laid.join(steps.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.lane") == F.col("s.lane")))
    laid = laid.select("d.doc_id", "d.size", "s.*", (F.col("start") + F.col("lane_start")).alias("start"))

    parts = F.transform(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)), lambda b: F.struct(
        b.alias("block"), F.greatest(b * block - F.col("start"), F.lit(0)).alias("first"), F.greatest(F.col("start") - b * block, F.lit(0)).alias("at"),
        (F.least((b + 1) * block, F.col("start") + F.col("size")) - F.greatest(b * block, F.col("start"))).alias("words")))
    plan = ("source", "blocks", "short", "short_rank", "key", "passes", "rest", "drawn_before", "all_drawn")
    pieces = laid.select("doc_id", *plan, F.explode(parts).alias("p")).select("doc_id", *plan, "p.*")

    # Each piece follows its block through the source's permutation to the block's places in the mixture.
    # The exchange that later steps by document need comes here, so that a task runs one Python worker and not two.
    pieces = pieces.withColumn("rank", _permuted("block", "blocks", "key")).repartition("doc_id")
    length = block - F.when(F.col("block") == F.col("blocks") - 1, F.col("short")).otherwise(0)
    before = F.col("rank") * block - F.when(F.col("rank") > F.col("short_rank"), F.col("short")).otherwise(0)
    whole = F.col("turn") < F.col("passes")
    taken = (pieces.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), "passes")))
             .withColumn("limit", F.when(whole, length).otherwise(F.least(length, F.col("rest") - before))).where("at < limit")
             .withColumn("draw", F.col("drawn_before") + F.col("turn") * F.col("blocks") + F.when(whole, F.col("block")).otherwise(F.col("rank")))
             .withColumn("place", _permuted("draw", "all_drawn", F.lit(seed).cast("long")))
             .withColumn("shard", F.floor(F.col("place") / SHARD_BLOCKS)).withColumn("slot", F.col("place") % SHARD_BLOCKS))
    taken = taken.withColumn("words", F.least("words", F.col("limit") - F.col("at")))
    return targets.select("source", "source_size", "target"), taken.select("doc_id", "source", "shard", "slot", "at", "first", "words")


def mixed_blocks(documents: DataFrame, **options) -> DataFrame:
    """The mixture as training blocks: ``shard``, ``slot``, ``source``, ``n_words``, ``doc_ids`` and ``text``.

    Options and rules are those of ``mixed_pieces``; pieces of one block are joined by line ends.
    """
    _, pieces = mixed_pieces(documents, with_text=True, **options)
    blocks = pieces.groupBy("shard", "slot").agg(
        F.first("source").alias("source"), F.sum("words").alias("n_words"), F.sort_array(F.collect_list(F.struct("at", "doc_id", "text"))).alias("parts"))
    return blocks.select("shard", "slot", "source", "n_words", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", "\n").alias("text"))


def words_taken(documents: DataFrame, **options) -> DataFrame:
    """How often the mixture takes each document's words, repeats counted.

    ``doc_id``, ``size`` (its words), ``source_size`` and ``target`` (of its source) and
    ``taken``.  One row per document; rows that repeat a doc_id in one source count as one.
    """
    sized = stored(_sized(documents), "sizes")
    targets, pieces = _mixed(sized, **options)
    rows = sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")).alias("d")
    taken = pieces.groupBy("doc_id", "source").agg(F.sum("words").alias("taken")).alias("p")
    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    rows = rows.join(targets.alias("t"), same, "left").select("d.*", "source_size", "target").alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & F.col("d.source").eqNullSafe(F.col("p.source"))
    return rows.join(taken, same, "left").select(
        "d.doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce("taken", F.lit(0)).alias("taken"))
