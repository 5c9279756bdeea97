"""Whitened components against a direct eigendecomposition of the same vectors."""

import math

import numpy as np

from spendcrawl.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, vector string")


def whitened(spark, rows):
    vectors = whitening.whole_vectors(table(spark, [(n, v, "x", None) for n, v in rows]))
    return whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()


def test_components_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(400, 7)) @ rng.normal(size=(7, 7)) + 1000
    mixed[:, 5] = mixed[:, 4]  # a dimension that repeats another
    rows = [(n, [float(x) for x in np.float32(v)]) for n, v in enumerate(mixed)]
    rows += [(500 + n, rows[0][1]) for n in range(300)] + [rows[1]]  # copies count once in the fit
    odd = [(900, None), (901, [None] * 7), (902, [math.nan] * 7), (903, [math.inf] * 7), (904, [1.0] * 6 + [None])]
    got = {}
    for r in whitened(spark, rows + odd):
        got.setdefault((r.vec_id, r.component), []).append(r)
    assert sorted(got) == sorted({(n, k) for n, _ in rows for k in range(1, 5)})
    assert len(got[1, 1]) == 2
    x = {n: np.floor(256 * np.array(v, float)).astype(int) for n, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    mean, sums = fit.mean(0), [int(s) for s in fit.sum(0)]
    values, vectors = np.linalg.eigh(np.cov((fit - np.round(mean)).T, bias=True))
    for k in range(1, 5):
        value, vector = values[-k], vectors[:, -k]
        want = np.array([(x[n] - mean) @ vector / math.sqrt(value) for n, _ in rows])
        found = np.array([got[n, k][0].whitened for n, _ in rows])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-7
        assert abs(got[0, k][0].explained / (value / values.sum()) - 1) < 1e-9
    for (n, _), (r, *_) in got.items():
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert r.deviation == sum((len(fit) * int(c) - s) ** 2 for c, s in zip(x[n], sums))


def test_tables_without_variance(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, None), (2, [])]) == []
    assert whitened(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])]) == []
    line = whitened(spark, [(1, [0.0, 0.0]), (2, [1.0]), (3, [2.0, 0.0])])  # varies in one direction only
    assert [(r.vec_id, r.component, r.explained) for r in line] == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]


def test_deviations_beyond_64_bits_are_null(spark):
    model = whitening.Whitening(10**9, np.array([0]), np.ones(1), np.ones((1, 1)), 1.0)
    found = model.deviations(np.array([[3], [10]]))
    assert found.tolist() == [9 * 10**18, None]


def test_orthogonal_columns_keep_the_product():
    rng = np.random.default_rng(8)
    for size in (0, 1, 2, 5, 64):
        half = rng.normal(size=(size, max(size - 1, 0)))
        matrix = half @ half.T
        factor = whitening.cholesky(matrix)
        columns = whitening.orthogonal_columns(factor)
        assert np.allclose(factor @ factor.T, matrix) and np.allclose(columns @ columns.T, matrix)
        products = columns.T @ columns
        assert np.abs(products - np.diag(products.diagonal())).max(initial=0) <= 1e-12 * products.max(initial=0)
