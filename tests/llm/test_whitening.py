import numpy as np
import pytest

from fieldwork.llm.whitening import cholesky_columns, orthogonal_columns, whiten


def table(spark, vectors):
    rows = [(i, v, 1, 0.5) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, whitened double")


def some_vectors(rows=400, size=12):
    rng = np.random.default_rng(4)
    return (rng.normal(size=(rows, size)) @ rng.normal(size=(size, size))).astype(np.float32)


def test_equals_a_direct_decomposition(spark):
    good = some_vectors()
    bad = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("inf")] * 12, [1.0, 2.0], [3e38] * 12]
    repeated = good[:5].tolist()
    rows = whiten(table(spark, good.tolist() + bad + repeated)).collect()
    fit = np.vstack([good, good[:5]]).astype(np.float64)
    x = np.floor(1024 * fit).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    ids = list(range(len(good))) + list(range(len(good) + len(bad), len(good) + len(bad) + 5))
    place = {i: k for k, i in enumerate(ids)}
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in ids for c in range(1, 9)]
    got = np.zeros((n, 8))
    for r in rows:
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[place[r.vec_id]], total))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(got.T @ got / n, np.eye(8), atol=1e-9)


def test_no_more_components_than_rank(spark):
    flat = np.outer(np.arange(30), [1.0, 2.0, -1.0]).tolist()
    assert {r.component for r in whiten(table(spark, flat)).collect()} == {1}
    assert whiten(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whiten(table(spark, [None, []])).count() == 0
    assert whiten(table(spark, [])).count() == 0


def test_factor_and_rotation_of_close_and_spread_eigenvalues():
    rng = np.random.default_rng(2)
    for size in (1, 2, 7, 40):
        for spectrum in (np.ones(size), 10.0 ** -np.arange(size), np.append(np.ones(size - 1), 0)):
            turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
            matrix = (turn * spectrum) @ turn.T
            factor = cholesky_columns(matrix)
            assert np.allclose(factor @ factor.T, matrix, atol=1e-13)
            columns = orthogonal_columns(factor)
            norms = (columns ** 2).sum(axis=0)
            assert np.allclose(norms, np.sort(spectrum)[::-1][:len(norms)], atol=1e-13)
            assert np.allclose(columns.T @ columns, np.diag(norms), atol=1e-13)
