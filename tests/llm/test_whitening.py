"""Whitened vectors against numpy, and eigenpairs of matrices with equal and missing ones."""

import numpy as np
import pytest

from logweir.llm.exact_eigen import largest_eigenpairs
from logweir.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int, x int"


def whitened(rows, data, **settings):
    return whiten(rows([(*d, "", 0, 0) for d in data], SCHEMA), **settings).collect()


def test_equals_brute_force(rows):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(700, 9)) @ random.normal(size=(9, 9))).astype(np.float32)
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(300)]
    data += [(5, None), (6, [1.0, None] + [0.0] * 7), (7, [float("nan")] * 9), (8, [float("inf")] * 9), (9, [1.0]), (10, [])]
    got = whitened(rows, data, components=4)
    assert len(got) == 4 * 1000
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for r in got:
        x = whole[r.vec_id if r.vec_id < 1000 else 0]
        exact = (x - sums / n) @ directions[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(exact)) < 1e-9
        assert r.n == n and r.deviation == ((n * x - sums) ** 2).sum()
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    first = {r.vec_id: r.whitened for r in got if r.component == 1}
    signs = {np.sign(first[i] * ((whole[i] - sums / n) @ directions[:, -1])) for i in range(700)}
    assert len(signs) == 1


def test_few_directions_and_no_rows(rows):
    line = [(i, [float(i), 2.0 * i, 1.0]) for i in range(5)]
    assert {r.component for r in whitened(rows, line)} == {1}
    assert all(r.explained == 1 for r in whitened(rows, line))
    assert whitened(rows, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    assert whitened(rows, []) == whitened(rows, [(1, None)]) == []
    large = whitened(rows, [(1, [1e12, 0.0]), (2, [0.0, 1.0])])
    assert [abs(r.whitened) for r in large] == pytest.approx([1, 1]) and {r.component for r in large} == {1}


def test_equal_and_close_eigenvalues(spark):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))
    for matrix in (np.diag([7, 7, 7, 2]), np.diag([10**15, 10**15 + 1, 5, 0]), np.ones((4, 4), int), np.rint(turn @ np.diag([9e6, 9e6, 4, 1]) @ turn.T).astype(int)):
        exact = np.linalg.eigvalsh(matrix.astype(float))[::-1]
        values, vectors = largest_eigenpairs(spark, matrix.astype(object), 3)
        assert np.allclose(values, exact[: len(values)], rtol=1e-12) and (len(values) == 3 or exact[1] < 1e-9)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * exact[0])
