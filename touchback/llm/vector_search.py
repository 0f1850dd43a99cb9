"""Exact top-k inner product search with block-at-a-time pruning.

Vectors are laid out in blocks of neighbouring rows, each with the largest and
smallest weight of every component.  A query's best possible score in a block is
bounded by those; it visits its blocks from the highest bound down and stops when
no bound reaches its k-th score.  Queries and vectors are both cut into groups,
every pair of groups is one unit of work, and the groups' best rows are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256
#: Rows in one group of queries and one group of vectors.
QUERY_ROWS, VECTOR_ROWS = 4096, 16384


def _laid_out(vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in an order that puts similar ones into the same block: halved along the widest component."""
    order, ready = [np.arange(len(ids))], []
    while order:
        rows = order.pop()
        if len(rows) <= BLOCK:
            ready.append(rows)
            continue
        widest = int(np.argmax(vectors[rows].var(axis=0)))
        rows = rows[np.lexsort((ids[rows], vectors[rows, widest]))]
        half = len(rows) // BLOCK // 2 * BLOCK or BLOCK
        order += [rows[half:], rows[:half]]
    rows = np.concatenate(ready)
    return vectors[rows], ids[rows]


def best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best vectors, best first, ties to the smaller id.

    A vector with the query's own id is left out; missing places have id -1.
    """
    vectors, ids = _laid_out(vectors, ids)
    cuts = range(0, len(ids), BLOCK)
    high = np.stack([vectors[c:c + BLOCK].max(axis=0) for c in cuts])
    low = np.stack([vectors[c:c + BLOCK].min(axis=0) for c in cuts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    found = np.full((len(queries), k), -1, np.int64)
    scores = np.full((len(queries), k), -np.inf)
    for turn in range(len(high)):
        block = order[:, turn]
        active = np.flatnonzero(bounds[np.arange(len(queries)), block] >= scores[:, -1])
        if not len(active):
            break
        for b in np.unique(block[active]):
            rows = active[block[active] == b]
            members = ids[b * BLOCK:(b + 1) * BLOCK]
            new = queries[rows] @ vectors[b * BLOCK:(b + 1) * BLOCK].T
            new[members[None, :] == own[rows, None]] = -np.inf
            every = np.concatenate([scores[rows], new], axis=1)
            names = np.concatenate([found[rows], np.broadcast_to(members, new.shape)], axis=1)
            top = np.lexsort((names, -every), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(every, top, 1), np.take_along_axis(names, top, 1)
    found[np.isneginf(scores)] = -1
    return found, scores


def _group_best(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        if not len(queries) or not len(vectors):
            return empty
        parts = []
        for _, same in queries.groupby(queries.weights.str.len()):
            own = vectors[vectors.weights.str.len() == len(same.weights.iloc[0])]
            if len(own):
                ids, scores = best(np.stack(same.weights).astype(float), same.vec_id.to_numpy(), np.stack(own.weights).astype(float), own.vec_id.to_numpy(), k)
                real = ids >= 0
                parts.append(pd.DataFrame({"query_id": np.repeat(same.vec_id.to_numpy(), k)[real.ravel()], "vec_id": ids[real], "score": scores[real].astype("int64")}))
        return pd.concat(parts) if parts else empty
    return run


def integer_weights(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``weights``: floor(scale * x) of each component x.

    Vectors that are null or hold a null or non-finite component are left out, as are rows without id.
    """
    whole = vectors.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    usable = whole.where(F.forall("x", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    return usable.select("vec_id", F.transform("x", lambda x: F.floor(x * scale).cast("long")).alias("weights"))


def _each(groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and integer ``weights``.  A query's own id is no
    candidate; vectors of another length score nothing.  Equal scores go to the
    smaller vec_id, and a query with fewer candidates gets them all.  Rows that
    repeat a vec_id count once.
    """
    queries, vectors = queries.dropDuplicates(["vec_id"]), vectors.dropDuplicates(["vec_id"])
    n_queries, n_vectors = queries.count(), vectors.count()
    across, down = max(1, math.ceil(n_queries / QUERY_ROWS)), max(1, math.ceil(n_vectors / VECTOR_ROWS))
    query_group, vector_group = F.pmod(F.xxhash64("vec_id"), F.lit(across)), F.pmod(F.xxhash64("vec_id"), F.lit(down))
    asked = queries.select("vec_id", "weights", query_group.alias("q"), _each(down).alias("v"))
    held = vectors.select("vec_id", "weights", _each(across).alias("q"), vector_group.alias("v"))
    found = asked.groupBy("q", "v").cogroup(held.groupBy("q", "v")).applyInPandas(_group_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
