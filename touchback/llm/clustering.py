"""K-means whose bounds follow moved centroids by plane geometry.

Every vector keeps its distance to its own centroid and to the next nearest one, as
they were when the vectors were last laid out.  When centroids move, the vectors of a
cluster all lie in one ball around its old centroid.  How much nearer another centroid
can have come to any point of that ball is a question in the plane through the ball's
centre and the two places of the centroid, and the answer is mostly far less than the
way that it moved.  Only vectors that these bounds leave in doubt are compared with all
centroids again; the rest are not even sent to Python.

Vectors and centroids are integers, so assignments, ties and means are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchback.llm.tables import stored

#: Vectors are laid out anew when this share of them is in doubt.
LAY_OUT_ABOVE = 0.5
#: Bounds must differ by more than rounding can explain.
_SURE = 1e-9


def loosening(centres: np.ndarray, radii: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For each ball (row) the most by which any of its points can have come nearer to each moved centroid (column).

    Seen from the middle of the way from ``old`` to ``new``, a point at an angle to the
    way gains at most the way's length times the angle's cosine: curves of equal gain are
    hyperbolas that approach that direction.  The ball's smallest angle decides.
    """
    way = new - old
    length = np.linalg.norm(way, axis=1)
    apart = centres[:, None, :] - ((old + new) / 2)[None, :, :]
    distance = np.linalg.norm(apart, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((apart * way).sum(axis=2) / (distance * length), -1, 1))
        angle -= np.arcsin(np.clip(radii[:, None] / distance, 0, 1))
    gain = length * np.clip(np.cos(np.maximum(angle, 0)), 0, 1)
    return np.where(length == 0, 0.0, np.where(distance <= radii[:, None], length, gain))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Vectors in doubt with their nearest centroid, its squared distance and the distance to the next; others keep theirs."""
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["weights"], width)
            cluster, near = (batch[name].to_numpy(zero_copy_only=False).copy() for name in ("cluster", "near"))
            doubt = batch["doubt"].to_numpy(zero_copy_only=False)
            squares = np.stack([_squared(rows[doubt], c) for c in centroids], axis=1)
            cluster[doubt] = squares.argmin(axis=1)
            if len(centroids) > 1:
                near[doubt] = np.sqrt(np.partition(squares, 1, axis=1)[:, 1].astype(float))
            distance = _squared(rows, centroids[cluster])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["weights"], batch["cluster"], pa.array(cluster), pa.array(distance), pa.array(near)],
                names=["vec_id", "weights", "was", "cluster", "distance", "near"])

    return vectors.select("vec_id", "weights", "cluster", "near", "doubt").mapInArrow(
        run, "vec_id long, weights array<long>, was int, cluster int, distance long, near double")


def _totals(vectors: DataFrame, width: int, count: int) -> np.ndarray:
    """Per cluster the summed components and, last, the number of vectors; Python integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch["weights"], width)
            for name, sign in (("cluster", 1), ("was", -1)):
                cluster = batch[name].to_numpy(zero_copy_only=False)
                for c in np.unique(cluster[cluster >= 0]):
                    own = rows[cluster == c]
                    sums[c] += sign * np.append(own.sum(axis=0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "sums"])

    parts = vectors.select("weights", "was", "cluster").mapInArrow(run, "cluster int, sums array<long>")
    sums = parts.select("cluster", F.posexplode("sums").alias("place", "amount")).groupBy("cluster", "place").agg(
        F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount"))
    totals = np.zeros((count, width + 1), object)
    for row in sums.collect():
        totals[row.cluster, row.place] = int(row.amount)
    return totals


def _means(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Floors of the clusters' exact means; an empty cluster's centroid stays."""
    return np.array([[v // row[-1] for v in row[:-1]] if row[-1] else old for row, old in zip(totals, centroids.tolist(), strict=True)],
                    np.int64).reshape(centroids.shape)


class _Layout(NamedTuple):
    """Vectors with their clusters and distances at given centroids."""

    vectors: DataFrame
    centroids: np.ndarray
    radii: np.ndarray
    totals: np.ndarray

    def bounded(self, centroids: np.ndarray) -> DataFrame:
        """The vectors with ``near`` loosened for moved centroids, and whether that leaves their cluster in ``doubt``."""
        old, new = self.centroids.astype(float), centroids.astype(float)
        drift = np.linalg.norm(new - old, axis=1)
        gains, gaps = loosening(old, self.radii, old, new), np.linalg.norm(new[:, None] - new[None], axis=2)
        np.fill_diagonal(gains, 0)
        np.fill_diagonal(gaps, np.inf)

        def of_own(values: np.ndarray) -> Column:
            return F.element_at(F.lit(values.tolist()), F.col("cluster") + 1)

        near = F.greatest(F.col("near") - of_own(gains.max(axis=1)), F.lit(0.0))
        far = F.sqrt("distance") + of_own(drift)
        bound = F.greatest(near, of_own(gaps.min(axis=1) / 2))
        return self.vectors.select("vec_id", "weights", "cluster", near.alias("near"), (far * (1 + _SURE) >= bound * (1 - _SURE)).alias("doubt"))

    def totals_at(self, centroids: np.ndarray) -> np.ndarray:
        """The clusters' totals with every vector at its nearest of the moved centroids."""
        if np.array_equal(centroids, self.centroids):
            return self.totals
        changed = _assigned(self.bounded(centroids).where("doubt"), centroids).where("was != cluster")
        return self.totals + _totals(changed, centroids.shape[1], len(centroids))


def _laid_out(vectors: DataFrame, centroids: np.ndarray) -> _Layout:
    rows = stored(_assigned(vectors, centroids).drop("was"), "clusters")
    radii = np.zeros(len(centroids))
    for row in rows.groupBy("cluster").agg(F.sqrt(F.max("distance")).alias("radius")).collect():
        radii[row.cluster] = row.radius * (1 + _SURE)
    totals = _totals(rows.withColumn("was", F.lit(-1)), centroids.shape[1], len(centroids))
    return _Layout(rows, centroids, radii, totals)


def start(vectors: DataFrame, clusters: int, seed: int = 3) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id; equal ids follow their components."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return np.array([r.weights for r in vectors.orderBy(order, "weights").limit(clusters).collect()], np.int64)


def clustered(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster integer ``weights`` of equal length: ``vec_id``, ``cluster``, squared ``distance``; and the centroids.

    Each round assigns every vector to its nearest centroid (ties: the smaller
    number) and moves the centroids to the floors of their means; empty ones stay.
    Vectors are assigned once more at the end.  Repeated rows count each; with fewer
    vectors than clusters each starts one; an empty table gives no rows and no
    centroids.  Components may go up to 100 million in size.
    """
    centroids = start(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    new = vectors.select("vec_id", "weights", F.lit(-1).alias("cluster"), F.lit(float("inf")).alias("near"), F.lit(True).alias("doubt"))
    layout = _laid_out(new, centroids)
    for _ in range(rounds):
        moved = _means(layout.totals_at(centroids), centroids)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
        bounded = layout.bounded(centroids)
        if bounded.where("doubt").count() > LAY_OUT_ABOVE * layout.totals[:, -1].sum():
            layout = _laid_out(bounded, centroids)
    return _assigned(layout.bounded(centroids), centroids).select("vec_id", "cluster", "distance"), centroids
