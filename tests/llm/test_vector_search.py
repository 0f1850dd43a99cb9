import random

import pytest

from touchback.llm import vector_search
from touchback.llm.vector_search import integer_weights, nearest


@pytest.mark.parametrize("group", [4096, 70])
def test_nearest_match_all_scores(spark, group, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 8)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", group // 7)
    monkeypatch.setattr(vector_search, "VECTOR_ROWS", group)
    chance = random.Random(2)
    rows = [(i, [round(chance.gauss(0, 0.05), 2) for _ in range(6)]) for i in range(300)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (0, rows[0][1])]  # ties and a repeated row
    bad = [(500, None), (501, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (None, rows[0][1])]
    weights = integer_weights(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>"))
    values = {r.vec_id: r.weights for r in weights.collect()}
    assert set(values) == {i for i, _ in rows}
    want = set()
    for q in (i for i in values if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(values[q], v, strict=True)), i) for i, v in values.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    found = nearest(weights.where("vec_id % 20 = 0"), weights).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_few_or_no_vectors(spark):
    weights = spark.createDataFrame([(1, [1, 2]), (2, [3, -4]), (3, [1])], "vec_id long, weights array<long>")
    assert sorted(map(tuple, nearest(weights, weights).collect())) == [(1, 1, 2, -5), (2, 1, 1, -5)]
    assert nearest(weights.limit(0), weights.limit(0)).collect() == []
