import numpy as np
import pytest

from touchback.llm import whitening


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, weights array<long>").repartition(4)


@pytest.mark.parametrize("block", [8192, 16])
def test_same_as_local_whitening(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block)
    chance = np.random.default_rng(3)
    spread = chance.normal(size=(5, 5)) * [90, 40, 20, 9, 4]
    vectors = np.floor(chance.normal(size=(300, 5)) @ spread.T).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]  # a repeated row counts twice
    whole = np.array([v for _, v in rows])
    found, fit = whitening.whitened(_frame(spark, rows), 3)
    off = len(rows) * whole - whole.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = ((whole - whole.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1][:, :3]
    got = {r.vec_id: r for r in found.collect()}
    assert found.count() == len(rows) == fit.n and fit.identity_error < 1e-9
    assert np.allclose(fit.explained, values[::-1][:3] / values.sum())
    assert all(got[i].deviation == int((off[i].astype(object) ** 2).sum()) for i in range(300))
    local = np.array([got[i].whitened for i, _ in rows])
    assert np.allclose(local * np.sign(local[0]), want * np.sign(want[0]))


def test_directions_without_spread_give_no_component(spark):
    found, fit = whitening.whitened(_frame(spark, [(1, [5, 1]), (2, [7, 1]), (3, [9, 1])]), 2)
    assert [len(r.whitened) for r in found.collect()] == [1, 1, 1] and fit.explained == pytest.approx([1])
    found, fit = whitening.whitened(_frame(spark, [(1, [5, 1])]), 2)
    assert [tuple(r) for r in found.collect()] == [(1, 0, [])] and fit == whitening.Fit(1, [], 0.0)


def test_no_vectors(spark):
    found, fit = whitening.whitened(_frame(spark, [(1, [5, 1])]).where("vec_id > 1"))
    assert found.collect() == [] and fit.n == 0
