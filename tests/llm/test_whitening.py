"""Whitened embeddings against a dense eigendecomposition."""

import math

import numpy as np
import pytest

from zonelytics.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)


def dense(vectors):
    """(distinct whole vectors, mean, eigenvalues, eigenvectors) by falling eigenvalue."""
    x = np.unique(np.floor(256 * np.array(vectors, np.float32).astype(float)), axis=0)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return x, x.mean(axis=0), values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("spread", [1.0, 1e-3])
def test_equals_dense_eigenvectors(spark, spread):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(300, 12)) * np.geomspace(40, 40 * spread, 12)) @ np.linalg.qr(rng.normal(size=(12, 12)))[0] + 7
    vectors = [*made.tolist(), *made[:40].tolist()]  # repeated rows count once in the fit
    rows = table(spark, [*vectors, None, [], [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [1.0, 2.0]])
    x, mean, values, axes = dense(vectors)
    model, error = whitening.fit(rows)
    assert model.n == len(x) and error < 1e-9
    assert np.allclose(model.deviations**2, values[:4], rtol=1e-11)
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-11)
    assert np.allclose(np.abs((model.axes * axes[:, :4]).sum(axis=0)), 1, atol=1e-12)
    found = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    assert sorted(found) == list(range(340))
    total = x.sum(axis=0)
    for i, v in enumerate(vectors):
        whole = np.floor(256 * np.array(v, np.float32).astype(float))
        assert found[i].deviation == sum(int(len(x) * a - s) ** 2 for a, s in zip(whole, total))
        assert np.allclose(np.abs(found[i].whitened), np.abs((whole - mean) @ axes[:, :4] / np.sqrt(values[:4])), atol=1e-8)


def test_equal_variances_and_few_dimensions(spark):
    """The corners of a cube have three equal variances; a line has one."""
    cube = [[float(a), float(b), float(c), 5.0] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    model, error = whitening.fit(table(spark, cube))
    assert np.allclose(model.deviations, 128) and error < 1e-9
    model, error = whitening.fit(table(spark, [[float(i), 2.0 * i] for i in range(9)]))
    assert model.axes.shape == (2, 1) and np.allclose(model.explained, 1)


@pytest.mark.parametrize("vectors", [[], [None, None], [[1.0, 2.0]] * 3])
def test_without_two_distinct_vectors_there_is_no_model(spark, vectors):
    rows = table(spark, vectors)
    model, _ = whitening.fit(rows)
    assert model is None and whitening.whiten(rows, model).count() == 0
