"""Whitening against an eigendecomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.llm.whitening import bidiagonalise, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def test_components_match_the_covariance_matrix(spark):
    random = np.random.default_rng(2)
    rows = np.floor(random.standard_normal((400, 8)) @ random.standard_normal((8, 8)) * 50) + 1e6
    odd = [None, [None] * 8, [1.0] * 7 + [float("nan")], [float("inf")] * 8, [], [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate([*rows.tolist(), *odd, rows[0].tolist()])], SCHEMA)
    known = np.concatenate([rows, rows[:1]])
    model = fit_whitening(frame, components=5)
    assert model.n == 401 and (model.sums == known.sum(axis=0)).all() and model.identity_error < 1e-9
    values, vectors = np.linalg.eigh(np.cov(known.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-10) and np.isclose(model.total_variance, values.sum())
    got = whiten(frame, model).orderBy("vec_id").collect()
    assert len(got) == 407 and all((r["whitened"] is None) == (400 <= r["vec_id"] < 406) for r in got)
    wanted = (known - known.mean(axis=0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = np.array([r["whitened"] for r in got if r["whitened"] is not None])
    assert np.allclose(found * np.sign((found * wanted).sum(axis=0)), wanted, atol=1e-7)


def test_equal_and_missing_deviations_are_found():
    random = np.random.default_rng(3)
    axes = np.linalg.qr(random.standard_normal((9, 9)))[0]
    variances = np.array([4.0, 4, 4, 2, 2, 1, 0, 0, 0])
    covariance = (axes * variances) @ axes.T
    deviations, components = bidiagonalise(lambda c: covariance @ c, 9)
    assert np.allclose(deviations**2, variances, atol=1e-10) and np.allclose(components @ components.T, np.eye(9))
    assert np.allclose((components.T * deviations**2) @ components, covariance, atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, [3.0, 4.0], None)] * 3, [(1, None, None)]])
def test_vectors_without_spread_have_no_components(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    model = fit_whitening(frame)
    assert len(model.variances) == 0
    assert [r["whitened"] for r in whiten(frame, model).collect()] == [[] if v else None for _, v, _ in rows]
