"""Whitening against a covariance matrix built and solved in one place."""

from __future__ import annotations

import numpy as np
import pytest

from topupflow.llm.embedding_whitening import (COMPONENTS, fit_whitening, integer_vectors, leading_eigenpairs, minres,
                                               whitened_components)

SCHEMA = "vec_id long, embedding array<float>, label int, x string, Component int"


def test_minres_solves_each_column():
    rng = np.random.default_rng(0)
    a = rng.standard_normal((25, 25))
    a, b = a + a.T, rng.standard_normal((25, 3))
    b[:, 1] = 0
    np.testing.assert_allclose(a @ minres(lambda v: a @ v, b, 60, 1e-13), b, atol=1e-9)


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5, 5, 5, 5, 1]), np.ones((3, 3)), np.diag([2.0]), np.eye(70), np.diag(np.arange(300.0)),
    np.diag([1e6, 1, 1 - 1e-9, 0.5, *np.linspace(0, 0.4, 60)])])
def test_eigenpairs_with_ties_gaps_and_few_dimensions(matrix):
    values, vectors = leading_eigenpairs(lambda v: matrix @ v, len(matrix), COMPONENTS)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:COMPONENTS], atol=1e-12 * values[0])
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12 * values[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_components_equal_a_dense_solution(spark):
    rng = np.random.default_rng(4)
    usual = rng.standard_normal((300, 9)) @ np.diag([3, 2.5, 2, 1.5, 1, 1, 1, 1, 0.5])
    rows = [(k, [float(c) for c in v]) for k, v in enumerate(usual)]
    rows += [(900 + k, rows[7][1]) for k in range(200)] + [(7, rows[7][1])]
    odd = [(1000, None), (1001, [None] * 9), (1002, [float("nan")] * 9), (1003, [1.0] * 8 + [float("-inf")]),
           (1004, []), (1005, [1.0])]
    table = spark.createDataFrame([(*r, None, "x", 1) for r in rows + odd], SCHEMA)
    vectors = integer_vectors(table)
    found = whitened_components(vectors, fit_whitening(vectors)).toPandas()

    x = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(rows) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    expected = {}
    for (vec_id, _), v in zip(rows, x):
        expected[vec_id] = ((n * v - sums) ** 2).sum(), (v - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    signs = {}
    for r in found.itertuples():
        deviation, white = expected[r.vec_id]
        white = white[r.component - 1]
        assert r.deviation == deviation
        assert signs.setdefault(r.component, np.sign(white * r.whitened)) * white == pytest.approx(r.whitened, abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        vectors = integer_vectors(spark.createDataFrame([(*r, 0, "", 0) for r in rows], SCHEMA))
        assert whitened_components(vectors, fit_whitening(vectors)).collect() == []
    line = integer_vectors(spark.createDataFrame([(k, [k / 4, k / 2], 0, "", 0) for k in range(9)], SCHEMA))
    assert {r["component"] for r in whitened_components(line, fit_whitening(line)).collect()} == {1}
