"""Recall and exact scores of nearest neighbours, on random vectors."""

from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logweir.llm import neighbours
from logweir.llm.neighbours import LEAF_VECTORS, Forest, leaves_together, nearest_classes, nearest_in_part, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score int, class int"


def search(rows, data, **settings):
    return nearest_neighbours(rows([(*d, 0, 0) for d in data], SCHEMA), F.col("vec_id") % 50 == 0, **settings).collect()


def test_recall_and_order(rows):
    random = np.random.default_rng(0)
    centres = random.normal(size=(60, 24))
    vectors = (centres[random.integers(0, 60, 6000)] + 0.5 * random.normal(size=(6000, 24))).astype(np.float32)
    got = search(rows, [(i, v.tolist()) for i, v in enumerate(vectors)])
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    found = {}
    for r in got:
        assert abs(r.score - exact[r.query_id] @ exact[r.vec_id]) < 1e-12
        found.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    hits = 0
    for q in range(0, 6000, 50):
        assert [r for r, *_ in sorted(found[q])] == [1, 2, 3, 4, 5]
        assert sorted(found[q]) == sorted(found[q], key=lambda r: r[1:])
        cosine = exact @ exact[q]
        cosine[q] = -2
        hits += len({v for *_, v in found[q]} & set(np.argsort(-cosine)[:5].tolist()))
    assert hits / (5 * 120) >= 0.9


def test_odd_vectors(rows):
    nan, inf = float("nan"), float("inf")
    data = [(0, [1.0, 0.0]), (50, [0.0, 0.0]), (100, None), (150, [nan, 1.0]), (200, [inf, 1.0]), (250, [None, 1.0])]
    data += [(i, [2.0, 0.0]) for i in range(301, 330)] + [(1, [1.0, 1.0]), (None, [1.0, 0.0]), (0, [1.0, 0.0])]
    got = search(rows, data)
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(0, i + 1, 301 + i, 1.0) for i in range(5)]
    assert [(r.query_id, r.vec_id) for r in search(rows, data[:1] + [(1, [0.0, 1.0])])] == [(0, 1)]
    assert search(rows, []) == []


def test_ties_go_to_the_smaller_key(rows):
    axes = np.eye(40).tolist()
    got = search(rows, [(0, [1.0] * 40), *((40 - i, axis) for i, axis in enumerate(axes))])
    assert [(r["rank"], r.vec_id) for r in got if r.query_id == 0] == [(i, i) for i in range(1, 6)]


def test_only_the_nearest_get_their_keys(rows):
    found = [(q, c, 100 - c, 1.0 if c < 8 else 0.5) for q in (1, 2) for c in range(40) for _ in range(3)]
    best = nearest_classes(rows(found, "asked long, class long, least long, score double"), 6).collect()
    assert sorted((r.asked, r["class"]) for r in best) == [(q, c) for q in (1, 2) for c in range(2, 8)]


def test_a_query_gets_its_nearest_from_all_leaves_of_a_part_at_once(monkeypatch):
    monkeypatch.setattr(neighbours, "PRODUCTS", 100)
    random = np.random.default_rng(3)
    vectors = random.integers(-2, 3, (400, 4)) + 0.5  # many equal cosines
    others = pd.DataFrame({"class": range(400), "least": random.permutation(400), "leaf": random.integers(0, 16, 400)})
    others["data"] = [v.tobytes() for v in vectors]
    queries = others[::20].assign(leaves=[np.sort(random.permutation(16)[:9]) for _ in range(20)])
    got = nearest_in_part(queries.drop(columns=["leaf", "least"]), others, 7)
    assert len(got) == 7 * 20
    for query in queries.itertuples():
        there = others[others["leaf"].isin(query.leaves)]
        mine, theirs = vectors[query.Index], vectors[there.index]
        cosine = (theirs @ mine / np.sqrt((theirs**2).sum(axis=1) * (mine @ mine))).round(12)
        nearest = there.iloc[np.lexsort((there["least"], -cosine))[:7]]
        assert set(got[got["asked"] == query.Index]["class"]) == set(nearest["class"])


def test_larger_tables_have_no_more_parts_until_those_are_full():
    assert [leaves // leaves_together(leaves, 100 * leaves, 65_536) for leaves in (1, 64, 512, 2048, 8192)] == [1, 4, 4, 4, 16]


@pytest.mark.parametrize("part_bytes", [1 << 11, 1 << 14])
def test_small_parts_find_the_same(rows, monkeypatch, part_bytes):
    vectors = np.random.default_rng(4).standard_normal((3000, 8))
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    whole = search(rows, data)
    monkeypatch.setattr(neighbours, "PART_BYTES", part_bytes)
    assert sorted(search(rows, data)) == sorted(whole)


@pytest.mark.parametrize(("spread", "most"), [(0.3, 0.05), (None, 0.7)])
def test_larger_tables_compare_a_smaller_share(spread, most):
    """Vectors in 100 clusters, and vectors without any."""
    random = np.random.default_rng(2)
    vectors = random.standard_normal((40_000, 32))
    if spread:
        vectors = random.standard_normal((100, 32))[random.integers(0, 100, len(vectors))] + spread * vectors
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shares = []
    for table in (vectors[:5000], vectors):
        forest = Forest(table[:10_000], 8, len(table) // LEAF_VECTORS, 7)
        needed, leaves = forest.leaves_needed(table[:10_000], 5, 0.95, 7), forest.leaves_of(table)
        hits, compared = 0, 0.0
        for query in range(0, 5000, 50):
            reached = np.isin(leaves, list(islice(forest.search(table[query]), needed))).any(axis=1)
            cosine = table @ table[query]
            cosine[query] = -2
            hits += reached[np.argsort(-cosine)[:5]].sum()
            compared += reached.mean() / 100
        assert hits / 500 >= 0.9
        shares.append(compared)
    assert shares[1] < 0.85 * shares[0] and shares[1] < most
