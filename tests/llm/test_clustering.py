import hashlib
import random

import numpy as np
import pytest

from touchback.llm import clustering
from touchback.llm.vector_search import integer_weights


def _by_hand(rows, clusters, rounds):
    """Every vector against every centroid in every round."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids, vectors = np.array([v for _, v in order[:clusters]]), np.array([v for _, v in rows])
    for _ in range(rounds + 1):
        squares = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        own, last = squares.argmin(axis=1), centroids
        centroids = np.array([vectors[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    return sorted((i, int(c), int(s)) for (i, _), c, s in zip(rows, own, squares.min(axis=1), strict=True)), last


@pytest.mark.parametrize("lay_out_above", [0, 0.5, 1])
def test_same_clusters_as_full_comparison(spark, monkeypatch, lay_out_above):
    monkeypatch.setattr(clustering, "LAY_OUT_ABOVE", lay_out_above)
    chance = random.Random(4)
    rows = [(i, [round(chance.gauss(40 * (i % 5), 30)) for _ in range(4)]) for i in range(400)]
    rows += [(500 + i, rows[0][1]) for i in range(200)] + [rows[1], rows[1]]  # a large group of copies, and repeated rows
    found, centroids = clustering.clustered(spark.createDataFrame(rows, "vec_id long, weights array<long>").repartition(5), 6, 7)
    want, last = _by_hand(rows, 6, 7)
    assert sorted(map(tuple, found.collect())) == want
    assert np.array_equal(centroids, last)


def test_copies_leave_clusters_empty_and_small_tables_start_fewer(spark):
    same = spark.createDataFrame([(i, [7, -7]) for i in range(5)], "vec_id long, weights array<long>")
    found, centroids = clustering.clustered(same, 3, 4)
    assert {(r.cluster, r.distance) for r in found.collect()} == {(0, 0)} and centroids.tolist() == [[7, -7]] * 3
    found, centroids = clustering.clustered(same.where("vec_id < 1"), 3, 4)
    assert list(map(tuple, found.collect())) == [(0, 0, 0)] and len(centroids) == 1
    found, centroids = clustering.clustered(same.where("vec_id < 0"), 3, 4)
    assert found.collect() == [] and len(centroids) == 0


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, 0.25], "x"), (2, None, "x"), (3, [0.5, None], None), (4, [float("inf"), 0.0], "x"), (None, [0.5, 0.5], "x")]
    weights = integer_weights(spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string"), 1024)
    assert list(map(tuple, clustering.clustered(weights)[0].collect())) == [(1, 0, 0)]


def test_loosening_holds_for_all_points_and_is_less_than_the_drift():
    chance = np.random.default_rng(1)
    centres, old = chance.normal(0, 10, (6, 5)), chance.normal(0, 10, (9, 5))
    new, radii = old + chance.normal(0, 2, old.shape), chance.uniform(0, 8, 6)
    bound = clustering.loosening(centres, radii, old, new)
    way = chance.normal(size=(20_000, 5))
    way *= (chance.uniform(0, 1, 20_000) ** 0.2 / np.linalg.norm(way, axis=1))[:, None]
    for i, (centre, radius) in enumerate(zip(centres, radii, strict=True)):
        points = centre + radius * way
        for j in range(len(old)):
            gained = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
            assert gained.max() <= bound[i, j] + 1e-9
    drift = np.linalg.norm(new - old, axis=1)
    assert (bound <= drift + 1e-9).all() and bound.mean() < 0.7 * drift.mean()
