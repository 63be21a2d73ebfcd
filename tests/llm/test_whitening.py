"""Whitening against a full eigendecomposition, on vectors made up for the test."""

import numpy as np
import pytest

from lendscope.llm import whitening

ROWS = "vec_id long, embedding array<float>, n string, component int"


@pytest.mark.parametrize("dims", [1, 2, 7, 40])
def test_leading_components_are_eigenvectors(dims):
    rng = np.random.default_rng(dims)
    a = rng.normal(size=(3 * dims, dims)) * rng.gamma(1, size=dims)
    matrix = a.T @ a
    values, vectors = whitening.leading_components(matrix)
    want = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert np.allclose(values, want, rtol=0, atol=1e-12 * want[0])
    assert np.allclose(matrix @ vectors.T, vectors.T * values, rtol=0, atol=1e-11 * want[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


@pytest.mark.parametrize("diagonal", [[5, 5, 5], [2, 2, 1, 1, 0], [1, 1 + 1e-12, 1e-9, 0], [0, 0], [3, 0, 0, 0]])
def test_equal_tiny_and_missing_eigenvalues(diagonal):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(diagonal),) * 2))[0]
    matrix = turn @ np.diag(np.array(diagonal, dtype=float)) @ turn.T
    values, vectors = whitening.leading_components((matrix + matrix.T) / 2)
    assert np.allclose(values, sorted((d for d in diagonal if d), reverse=True), atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_inertia_counts_eigenvalues_above_a_shift():
    a = np.random.default_rng(1).normal(size=(12, 12))
    a = a + a.T
    values = np.linalg.eigvalsh(a)
    for shift in np.linspace(-8, 8, 33):
        assert whitening.count_above(a, shift) == (values > shift).sum()
    assert whitening.count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_every_vector_gets_its_whitened_components(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(60, 20)) * np.arange(1, 21)).astype("float32")
    rows = [(i, v.tolist(), "a", 0) for i, v in enumerate(x)] + [(100, x[0].tolist(), "a", 0), (100, x[0].tolist(), "a", 0)]
    odd = [None, [], [None] * 20, [float("nan")] + [1.0] * 19, [float("inf")] + [1.0] * 19, [1e30] * 20]
    rows += [(200 + i, v, None, None) for i, v in enumerate(odd)] + [(None, x[1].tolist(), None, None)]
    got = whitening.whiten(spark.createDataFrame(rows, ROWS).repartition(4)).toPandas()
    assert len(got) == 63 * 16 and set(got["vec_id"].dropna()) == {*range(60), 100}

    steps = np.floor(x.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(steps, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    own = got[got["vec_id"].between(0, 59)].sort_values(["vec_id", "component"])
    white = own["whitened"].to_numpy().reshape(60, 16)
    want = (steps - fit.mean(axis=0)) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-8)
    assert np.allclose(own["explained"][:16], values[::-1][:16] / values.sum(), rtol=1e-9)
    assert own["deviation"][::16].tolist() == ((len(fit) * steps - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert (got["n"] == 60).all() and (got["identity_error"] < 1e-10).all()


def test_tables_without_spread(spark):
    assert whitening.whiten(spark.createDataFrame([], ROWS)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0), (3, [4.0], "", 0)], ROWS)).toPandas()
    assert sorted(zip(same["vec_id"], same["component"])) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]
    assert same["whitened"].isna().all() and (same["deviation"] == 0).all()
