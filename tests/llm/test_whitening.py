"""Whitened embeddings against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantflow.llm import whitening

ODD = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]


def made_up(spark, vectors):
    """Vectors with columns named like those that the operator uses itself."""
    rows = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<double>")
    return rows.withColumns({c: F.col("id") for c in ["_vector", "i", "value", "whitened", "length"]})


def places(df, components=8):
    model = whitening.fit(df, "v")
    return model, {r.id: r.whitened for r in whitening.whiten(df, "v", model, components).collect()}


def test_whitening_matches_eigendecomposition(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(400, 5)) @ random.normal(size=(5, 5)) * [1, 1e-3, 1, 10, 1] + 1e5
    vectors[7] = vectors[8]
    model, found = places(made_up(spark, [*vectors.tolist(), *ODD]), 3)
    centred = vectors - vectors.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(vectors))
    assert model.spread.rows == 400
    assert model.variances == pytest.approx(variances[::-1], rel=1e-8)
    assert model.explained == pytest.approx(variances[::-1] / variances.sum())
    assert sorted(found) == list(range(400))
    got = np.array([found[k] for k in range(400)])
    wanted = centred @ components[:, :1:-1] / np.sqrt(variances[:1:-1])
    assert np.abs(got) == pytest.approx(np.abs(wanted), abs=1e-6)
    assert got.T @ got / 400 == pytest.approx(np.eye(3), abs=1e-8)


def test_small_variances_keep_their_digits():
    """The product of all variances is exact although they span twelve orders of magnitude."""
    core, scale = np.array([[2, 1, 0.5], [1, 3, 1], [0.5, 1, 1]]), np.array([1, 1e-3, 1e-6])
    matrix = core * np.outer(scale, scale)
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(matrix))
    assert columns @ columns.T == pytest.approx(matrix, rel=1e-12, abs=0)
    assert np.prod((columns ** 2).sum(axis=0)) == pytest.approx(np.linalg.det(core) * 1e-18, rel=1e-12)


def test_directions_without_variance_give_no_component(spark):
    random = np.random.default_rng(2)
    flat = np.column_stack([random.normal(size=(50, 2)), np.full(50, 7.0)])
    flat = np.column_stack([flat, flat[:, 0] + flat[:, 1]])
    model, found = places(made_up(spark, flat.tolist()))
    assert len(model.variances) == 2 and all(len(w) == 2 for w in found.values())


@pytest.mark.parametrize("vectors", [[], ODD[:5], [[1.0, 2.0]], [[3.0, 4.0]] * 5])
def test_nothing_to_whiten(spark, vectors):
    model, found = places(made_up(spark, vectors))
    assert len(model.variances) == 0
    assert all(w == [] for w in found.values()) and len(found) == model.spread.rows
