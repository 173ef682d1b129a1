"""Whitened components against a dense eigenvalue solver, and on odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ovalrank.llm.whitening import eigenvalues_above, fit_whitening, leading_components, whiten


def _covariance(values, seed=1):
    turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    a = (turned * np.array(values, dtype=float)) @ turned.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [[9, 5, 2, 1, 0.5, 0], [4, 4, 4, 1, 1], [1, 1 - 1e-9, 1e-3, 0, 0], [1e12, 1, 1e-2], [3, 0, 0, 0], [2]])
def test_components_of_known_spectra(values):
    a = _covariance(values)
    for shift in (0.7, 1.5, 4.5):
        assert eigenvalues_above(a, shift) == sum(v > shift for v in values)
    found, vectors = leading_components(a, 3)
    kept = [v for v in values[:3] if v > 1e-11 * max(values)]
    assert found == pytest.approx(kept, rel=1e-9)
    assert np.abs(vectors @ vectors.T - np.eye(len(kept))).max() < 1e-10
    assert np.abs(a @ vectors.T - vectors.T * found).max() < 1e-9 * max(values)


def test_counts_without_positive_diagonal():
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert eigenvalues_above(np.zeros((3, 3)), 0.0) == 0


def _rows(spark, vectors):
    rows = [(i // 2, v, i, "n") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int, x string").repartition(3)


def test_whitening_of_rows(spark):
    random = np.random.default_rng(5)
    vectors = [[float(v) for v in row] for row in random.standard_normal((300, 7)) * [3, 2, 1, 1, 1, 0.5, 0.1]]
    odd = [None, [], [1.0] * 6, [None] + [1.0] * 6, [float("nan")] + [1.0] * 6, [float("inf")] + [1.0] * 6, [1e30] * 7]
    rows = _rows(spark, vectors + odd + vectors[:20] * 5)
    model = fit_whitening(rows, 4)
    found = whiten(rows, model).collect()
    x = np.unique(np.floor(np.array(vectors, dtype=np.float32).astype(float) * 256), axis=0)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 4 * 400 and {r.n for r in found} == {len(x)}
    assert {r.component: r.explained for r in found} == pytest.approx({k + 1: values[-1 - k] / values.sum() for k in range(4)})
    for k in range(4):
        want = np.abs(centred @ axes[:, -1 - k]) / np.sqrt(values[-1 - k])
        got = {round(abs(r.whitened), 7) for r in found if r.component == k + 1}
        assert got == {round(w, 7) for w in want}
    exact = {sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x}
    assert {int(r.deviation) for r in found} == exact
    assert max(r.identity_error for r in found) < 1e-10


def test_large_entries_stay_exact(spark):
    rows = _rows(spark, [[1e9, 1.0], [-1e9, 2.0], [5e8, 0.0]])
    model = fit_whitening(rows, 2)
    x = [[int(np.float32(a)) * 256 for a in v] for v in ([1e9, 1.0], [-1e9, 2.0], [5e8, 0.0])]
    sums = [sum(c) for c in zip(*x)]
    assert {int(r.deviation) for r in whiten(rows, model).collect()} == {sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for v in x}


def test_without_variance(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]] * 3):
        rows = _rows(spark, vectors)
        assert whiten(rows, fit_whitening(rows, 4)).count() == 0
