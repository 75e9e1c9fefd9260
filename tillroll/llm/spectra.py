"""Exact eigenvalues and accurate eigenvectors of a symmetric matrix of whole numbers.

The characteristic polynomial is computed modulo many primes, each by a task
of its own, and put together by the Chinese remainder theorem, so its
coefficients are exact. All roots of a symmetric matrix are real, so the
number of roots above a point is the number of sign changes in the polynomial
shifted there, which isolates every root, repeated ones included.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, isqrt

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Bits to which roots are isolated, and fractional bits of the inverse iteration.
ROOT_BITS, BITS = 96, 256


def large_primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2**31."""
    small = np.ones(isqrt(2**31) + 1, bool)
    small[:2] = False
    for p in range(2, isqrt(len(small)) + 1):
        small[p * p :: p] &= not small[p]
    found, top = [], 2**31
    while len(found) < count:
        low = top - (1 << 20)
        free = np.ones(top - low, bool)
        for p in np.flatnonzero(small).tolist():
            free[-low % p :: p] = False
        found += (np.flatnonzero(free)[::-1] + low).tolist()
        top = low
    return found[:count]


def hessenberg(matrix: np.ndarray, p: int) -> np.ndarray:
    """A matrix similar to this one modulo ``p`` with zeros below the first subdiagonal."""
    h = matrix.copy()
    for k in range(1, len(h) - 1):
        if not (below := np.flatnonzero(h[k:, k - 1])).size:
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    return h


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """The characteristic polynomial modulo ``p``, lowest power first."""
    h, size = hessenberg(matrix, p), len(matrix)
    minors = np.zeros((size + 1, size + 1), np.int64)
    minors[0, 0] = 1
    for k in range(1, size + 1):
        minors[k, 1:] = minors[k - 1, :-1]
        minors[k] = (minors[k] - h[k - 1, k - 1] * minors[k - 1]) % p
        product = 1
        for i in range(k - 1, 0, -1):
            if not (product := product * int(h[i, i - 1]) % p):
                break
            minors[k] = (minors[k] - int(h[i - 1, k - 1]) * product % p * minors[i - 1]) % p
    return minors[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact characteristic polynomial of a positive semidefinite matrix, lowest power first."""
    size, trace = len(matrix), sum(row[i] for i, row in enumerate(matrix))
    # No coefficient is larger than if all roots were equal.
    most = max(comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))
    primes = large_primes(most.bit_length() // 30 + 2)
    shared = spark.sparkContext.broadcast(matrix)

    def reduced(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        exact = np.array(shared.value, dtype=object)
        for part in parts:
            rows = [polynomial_modulo((exact % p).astype(np.int64), p) for p in part["prime"].tolist()]
            yield pd.DataFrame({"prime": part["prime"], "residues": rows})

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    found = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    modulus, values = 1, [0] * (size + 1)
    for p, residues in found.mapInPandas(reduced, "prime long, residues array<long>").collect():
        inverse = pow(modulus, -1, p)
        values = [v + modulus * ((r - v) * inverse % p) for v, r in zip(values, residues, strict=True)]
        modulus *= p
    return [v - modulus if 2 * v > modulus else v for v in values]


def shifted(polynomial: list[int], by: int) -> list[int]:
    """The polynomial with its roots moved down by ``by``."""
    out = list(polynomial)
    for first in range(len(out) - 1):
        for place in range(len(out) - 2, first - 1, -1):
            out[place] += by * out[place + 1]
    return out


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``, repeated ones counted as often as they repeat; all roots must be real."""
    signs = [c > 0 for c in shifted(polynomial, point) if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def isolated(polynomial: list[int], number: int, low: int, high: int) -> int:
    """The whole number just below the root of this number, largest first, which lies in ``(low, high]``."""
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if roots_above(polynomial, middle) >= number else (low, middle)
    return low


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots as ``(numerator, bits)``, each ``numerator / 2**bits`` to ``ROOT_BITS`` bits."""
    found, top = [], -polynomial[-2] if len(polynomial) > 1 else 0
    for number in range(1, min(count, roots_above(polynomial, 0)) + 1):
        whole = isolated(polynomial, number, 0, top)
        bits = max(0, ROOT_BITS - whole.bit_length())
        finer = [c << bits * (len(polynomial) - 1 - power) for power, c in enumerate(shifted(polynomial, whole))]
        found.append(((whole << bits) + isolated(finer, number, 0, 1 << bits) + 1, bits))
        top = whole + 1
    return found


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination on fixed-point numbers; a pivot of zero counts as the smallest number."""
    a = np.column_stack([matrix, right])
    size = len(a)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1 :, k] << BITS) // a[k, k]
        a[k + 1 :, k:] -= factors[:, None] * a[k, k:] >> BITS
    x = np.zeros(size, dtype=object)
    for k in range(size - 1, -1, -1):
        x[k] = ((a[k, size] - ((a[k, k + 1 : size] * x[k + 1 :]).sum() >> BITS)) << BITS) // a[k, k]
    return x


def _unit(vector: np.ndarray) -> np.ndarray:
    return (vector << BITS) // isqrt(int((vector * vector).sum()))


def eigenvectors(matrix: list[list[int]], roots: list[tuple[int, int]]) -> np.ndarray:
    """A unit eigenvector per root as a column, by inverse iteration on the matrix less the root.

    Vectors of equal roots are made orthogonal to each other.
    """
    exact, found = np.array(matrix, dtype=object), []
    for number, (numerator, bits) in enumerate(roots):
        less = exact << BITS
        less[np.diag_indices(len(exact))] -= numerator << BITS - bits
        start = np.random.default_rng(number).integers(-(2**30), 2**30, len(exact)).astype(object)
        vector = _unit(start)
        for _ in range(3):
            vector = _unit(_solved(less, vector))
            for other in found:
                vector = vector - (other * ((vector * other).sum() >> BITS) >> BITS)
            vector = _unit(vector)
        found.append(vector)
    return np.array([[int(x) / 2**BITS for x in v] for v in found]).reshape(len(found), len(exact)).T
