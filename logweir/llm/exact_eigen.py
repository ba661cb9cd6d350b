"""Eigenvalues and eigenvectors of a large integer matrix, to any precision.

The matrix is symmetric and has no negative eigenvalue. Its characteristic
polynomial is found exactly, so that roots that lie close together, or are equal,
are told apart for certain. Spark spreads the costly parts: the polynomial by
primes, the vectors by eigenvalue.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Bits that the trace has once scaled; the roots are whole numbers at that scale.
PRECISION = 224


class Root(NamedTuple):
    """``value`` / 2 ** ``scale``, which is an eigenvalue ``times`` times."""

    value: int
    scale: int
    times: int


def primes_below(limit: int, bits: int) -> list[int]:
    """The largest primes below ``limit`` (at most 2 ** 31) whose product has over ``bits`` bits."""
    small = np.arange(2, math.isqrt(limit) + 1)
    for n in range(2, math.isqrt(len(small)) + 2):
        small = small[(small % n > 0) | (small == n)]
    found, n, product = [], limit, 1
    while product.bit_length() <= bits:
        n -= 1
        if (n % small).all():
            found.append(n)
            product *= n
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """The characteristic polynomial modulo a prime below 2 ** 31, constant term first.

    The matrix is first brought to Hessenberg form, where only one diagonal is left
    below the main one and the polynomials of its corners follow from each other.
    """
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        pivot = k + 1 + pivots[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(1)) % prime
    corners = np.zeros((size + 1, size + 1), np.int64)
    corners[0, 0] = 1
    below = np.zeros(0, np.int64)  # products of the lower diagonal from each column to this one
    for k in range(size):
        if k:
            below = np.append(below, 1) * h[k, k - 1] % prime
        corners[k + 1, 1:] = corners[k, :-1]
        corners[k + 1] -= h[k, k] * corners[k] % prime
        corners[k + 1] -= ((h[:k, k] * below % prime)[:, None] * corners[:k] % prime).sum(0)
        corners[k + 1] %= prime
    return corners[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, constant term first, joined from remainders by Chinese remaindering."""
    size, trace = len(matrix), int(sum(matrix.diagonal()))
    # No coefficient is larger than if all eigenvalues were equal.
    bound = max(math.comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))
    primes = primes_below(1 << 31, bound.bit_length() + 1)
    remainders = F.udf(lambda prime: polynomial_modulo(matrix, prime), "array<bigint>")
    found = spark.createDataFrame([(p,) for p in primes], "prime bigint").select("prime", remainders("prime").alias("r")).collect()
    product = math.prod(primes)
    coefficients = [0] * (size + 1)
    for prime, row in found:
        others = product // prime
        unit = others * pow(others, -1, prime)
        for i, r in enumerate(row):
            coefficients[i] += r * unit
    return [c - product if (c := total % product) > product // 2 else c for total in coefficients]


def largest_roots(coefficients: list[int], count: int) -> list[Root]:
    """The ``count`` largest positive roots, falling; one root more often than once counts as often.

    All roots must be real and none negative. Then the changes of sign among the
    coefficients of p(x + a) are exactly the number of roots above a. Halving ranges
    by that number parts the roots; the sign of p then narrows a single one down.
    """
    size = len(coefficients) - 1
    trace = -coefficients[-2] if size else 0
    scale = max(0, PRECISION - trace.bit_length())
    scaled = [c << scale * (size - i) for i, c in enumerate(coefficients)]

    def above(a: int) -> int:
        shifted = list(scaled)
        for i in range(size):
            for j in range(size - 1, i - 1, -1):
                shifted[j] += a * shifted[j + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    def value(x: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * x + c
        return total

    found: list[Root] = []
    ranges = [(0, trace << scale, above(0), 0)]  # the highest last
    while ranges and count > 0:
        low, high, over_low, over_high = ranges.pop()
        times = over_low - over_high
        if times == 1:
            while high - low > 1:
                middle = (low + high) // 2
                # The sign tells whether an odd number of roots is above.
                if (at := value(middle)) and (at < 0) == (over_low % 2 == 1):
                    low = middle
                else:
                    high = middle
        if times and high - low <= 1:
            found.append(Root(high, scale, min(times, count)))
            count -= times
        elif times:
            middle = (low + high) // 2
            over_middle = above(middle)
            ranges += [(low, middle, over_low, over_middle), (middle, high, over_middle, over_high)]
    return found


def _solved(matrix: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """The solution of a system in whole numbers with ``bits`` binary places, by elimination with pivots."""
    rows, size = np.column_stack([matrix, right]), len(matrix)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1  # an eigenvalue that is met exactly
        factors = (rows[k + 1 :, k] << bits) // rows[k, k]
        rows[k + 1 :, k:] -= factors[:, None] * rows[k, k:] >> bits
    solution = np.zeros(size, object)
    for k in reversed(range(size)):
        solution[k] = ((rows[k, size] << bits) - (rows[k, k + 1 : size] * solution[k + 1 :]).sum()) // rows[k, k]
    return solution


def vectors_of(matrix: np.ndarray, root: Root) -> list[list[float]]:
    """``root.times`` unit eigenvectors at right angles, by inverse iteration.

    The eigenvalue is so exact that each solution lies in its space of eigenvectors
    but for a tiny part, whatever the iteration starts from.
    """
    size, bits = len(matrix), 2 * PRECISION
    shifted = matrix * (1 << root.scale) - np.diag([root.value] * size).astype(object)
    random, found = np.random.default_rng(5), []
    for _ in range(root.times):
        vector = random.integers(-(1 << 30), 1 << 30, size).astype(object)
        for _ in range(2):
            vector = _solved(shifted, vector << bits // 4, bits)
            for other in found:
                vector = vector - (((vector * other).sum() << bits) // (other * other).sum() * other >> bits)
            excess = max(0, int(np.abs(vector).max()).bit_length() - bits)
            vector = vector >> excess
        found.append(vector)
    lengths = [math.isqrt((v * v).sum()) for v in found]
    return [[int(x) / length for x in v] for v, length in zip(found, lengths, strict=True)]


def largest_eigenpairs(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """The ``count`` largest eigenvalues above zero, falling, and a row with the unit eigenvector of each.

    ``matrix`` holds Python integers. A matrix of lower rank has fewer of them.
    """
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)
    if not roots:
        return [], np.zeros((0, len(matrix)))
    vectors = F.udf(lambda n: vectors_of(matrix, roots[n]), "array<array<double>>")
    found = spark.createDataFrame([(n,) for n in range(len(roots))], "n int").select("n", vectors("n").alias("v")).collect()
    values = [r.value / (1 << r.scale) for r in roots for _ in range(r.times)]
    return values, np.array([v for row in sorted(found) for v in row["v"]])
