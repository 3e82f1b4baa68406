"""Whitening against eigenvectors of the covariance matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimkit.llm.whitening import _components, _triangle, fit_whitening, whitened

r = np.random.default_rng(1)
TWICE = np.vstack([np.diag([3.0, 3, 2, 2, 2, 1]), -np.diag([3.0, 3, 2, 2, 2, 1])])


@pytest.mark.parametrize(
    "rows",
    [
        r.standard_normal((900, 24)), r.standard_normal((900, 24)) * np.geomspace(1, 1e-6, 24), r.standard_normal((10, 24)), TWICE,
        TWICE @ np.linalg.qr(r.standard_normal((6, 6)))[0], np.ones((5, 3)), r.standard_normal((1, 4)), r.standard_normal((9, 1)),
        np.hstack([r.standard_normal((50, 1))] * 8),
    ],
    ids=["plain", "graded", "few rows", "equal spreads", "equal spreads turned", "constant", "one row", "one dimension", "copied dimension"],
)
def test_components(rows):
    n, size = rows.shape
    centred = rows - rows.mean(0)
    variances, total, directions = _components(_triangle(np.array_split(centred, 3), size), n, size)
    covariance = centred.T @ centred / n
    assert len(variances) == np.linalg.matrix_rank(centred)
    np.testing.assert_allclose(variances, np.linalg.eigvalsh(covariance)[::-1][: len(variances)], rtol=1e-9)
    assert total == pytest.approx(np.trace(covariance))
    white = centred @ directions
    np.testing.assert_allclose(white.T @ white / n, np.eye(len(variances)), atol=1e-9)


def test_whitened_rows(spark):
    vectors = r.integers(0, 50, (300, 5)).astype(float) + 1e6
    odd = [None, [], [1.0, 2.0], [float("nan")] * 5, [float("inf")] * 5, [None, 1.0, 1.0, 1.0, 1.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *vectors[:40].tolist(), *odd])]
    df = spark.createDataFrame(rows, "v long, length array<double>")  # names that the operator uses too
    fit = fit_whitening(df, "length", 3)
    different = np.unique(vectors, axis=0)
    assert fit.n == len(different) and fit.sums == different.sum(0).tolist() and fit.identity_error < 1e-9
    got = {row.v: row.white for row in df.select("v", whitened(F.col("length"), fit).alias("white")).collect()}
    spreads, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    want = (vectors - different.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(spreads[::-1][:3])
    np.testing.assert_allclose(np.abs([got[i] for i in range(300)]), np.abs(want), atol=1e-7)
    assert got[305] == got[5] and all(got[i] is None for i in range(340, 346))


def test_no_vectors(spark):
    assert fit_whitening(spark.createDataFrame([(None,)], "v array<float>"), "v", 3) is None
