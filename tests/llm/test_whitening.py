"""Whitened vectors against numpy's eigenvectors, and the exact parts against whole-number arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import spectra
from tillroll.llm.whitening import whitened_vectors


def whiten(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, n int").repartition(3)
    return whitened_vectors(table, **options).collect()


def rows_of(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "clash", 7) for i, v in enumerate(vectors)]


def test_equals_numpy_on_distinct_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 9)) * np.arange(1, 10)
    given = [*vectors, *vectors[:50], None, [float("nan")] * 9, [float("inf")] + [0.0] * 8, [None] * 9]
    found = whiten(spark, rows_of(given))
    assert len(found) == 350 * 4
    x = np.unique(np.floor(256 * vectors).astype(int), axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    signs = {}
    for row in found:
        own = np.floor(256 * np.array(given[row.vec_id])).astype(int)
        expected = (own - x.mean(axis=0)) @ axes[:, row.component - 1] / np.sqrt(values[row.component - 1])
        sign = signs.setdefault(row.component, np.sign(expected * row.whitened))
        assert row.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert row.n == len(x) and row.deviation == int(((len(x) * own - x.sum(axis=0)) ** 2).sum())
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-12)
        assert 0 <= row.identity_error < 1e-10


def test_huge_components_stay_exact(spark):
    found = whiten(spark, rows_of([[2.0**40, 0], [0, 3], [5, 2.0**33]]), steps=1)
    assert {r.vec_id: r.deviation for r in found} == {
        i: sum((3 * a - b) ** 2 for a, b in zip(v, (2**40 + 5, 2**33 + 3), strict=True))
        for i, v in enumerate([(2**40, 0), (0, 3), (5, 2**33)])
    }
    assert {r.component for r in found} == {1, 2}


def test_short_equal_and_missing_vectors(spark):
    found = whiten(spark, rows_of([[1], [1, 0], [0, 1], []]))
    assert len(found) == 8 and {r.n for r in found} == {3}
    for vectors in ([], [None], [[]], [[1, 2]] * 3, [[1, 2]]):
        assert whiten(spark, rows_of(vectors)) == []


def test_equal_variances_give_orthogonal_components(spark):
    found = whiten(spark, rows_of([s * np.eye(5)[i] for i in range(5) for s in (-1, 1)]))
    assert {r.component for r in found} == {1, 2, 3, 4}
    assert all(r.explained == pytest.approx(0.2) and r.identity_error < 1e-12 for r in found)


@pytest.mark.parametrize("size", [1, 2, 5, 12])
def test_polynomial_and_roots(spark, size):
    x = np.random.default_rng(size).integers(-50, 50, (size + 3, size))
    x[:, -1] = x[:, 0]
    matrix = x.T @ x
    polynomial = spectra.characteristic_polynomial(spark, matrix.tolist())
    assert polynomial[-1] == 1 and polynomial[-2] == -matrix.trace()
    assert np.allclose(np.poly(matrix.astype(float))[::-1], np.array(polynomial, float), rtol=1e-6, atol=1e-6 * max(map(abs, polynomial)))
    values = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    roots = [root / 2**bits for root, bits in spectra.largest_roots(polynomial, size)]
    assert len(roots) == max(1, size - 1) and np.allclose(roots, values[: len(roots)])


def test_primes():
    primes = spectra.large_primes(70_000)
    assert primes[:3] == [2147483647, 2147483629, 2147483587]
    assert len(set(primes)) == 70_000 and all(pow(2, p - 1, p) == 1 for p in primes[::500])
