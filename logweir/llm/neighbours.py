"""Approximate nearest neighbours by cosine, with a forest of random-projection trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweir.llm.staging import hash_sample, numbered, staged
from logweir.session import ship_package

# Vectors that the trees are built on, chosen by a hash, and how many of them a leaf holds at least.
SAMPLE_VECTORS, LEAF_SAMPLE = 40_000, 4
# Vectors of the whole table that a leaf is to hold, as long as the sample allows.
LEAF_VECTORS = 100
# Sampled vectors whose neighbours tell how many leaves a query needs.
TRIALS = 256
# Parts that each tree is cut into at least, and bytes of vectors that one part holds at most: that many in
# the tree, and that many of queries.
TREE_PARTS, PART_BYTES = 4, 32 << 20
# Pairs of vectors that are compared at once, in a product and in full precision, and how far apart rounding may
# put equal cosines.
PRODUCTS, PAIRS, ROUNDING = 1 << 20, 1 << 16, 1e-12


class Forest:
    """Trees of planes over directions of unit length.

    All planes of one level of a tree have the same normal, the difference of two sampled
    vectors, and each has the median of its node as offset. So a plane takes one number,
    and trees can be deep. Leaves are numbered from 0 through all trees.
    """

    def __init__(self, sample: np.ndarray, trees: int, leaves: int, seed: int):
        random = np.random.default_rng(seed)
        self.depth = max(0, leaves.bit_length() - 1) if len(sample) else 0
        self.trees, self.width = trees, 1 << self.depth
        pairs = random.integers(0, max(1, len(sample)), (2, trees, self.depth))
        normals = sample[pairs[0]] - sample[pairs[1]] if self.depth else np.zeros((trees, 0, sample.shape[1]))
        same = ~normals.any(axis=2)
        normals[same] = random.standard_normal((int(same.sum()), sample.shape[1]))
        self.normals = normals / np.linalg.norm(normals, axis=2, keepdims=True)
        self.offsets = np.zeros((trees, self.width))  # of node n of level l at 2**l + n
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for level in range(self.depth):
                along = sample @ self.normals[tree, level]
                order = np.lexsort((along, node))
                ids, begin, count = np.unique(node[order], return_index=True, return_counts=True)
                self.offsets[tree, ids] = along[order[begin + (count - 1) // 2]]
                node = 2 * node + (along > self.offsets[tree, node])

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree."""
        found = np.empty((len(points), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.ones(len(points), np.int64)
            for along in (points @ self.normals[tree].T).T:
                node = 2 * node + (along > self.offsets[tree, node])
            found[:, tree] = node - self.width + tree * self.width
        return found

    def search(self, point: np.ndarray) -> Iterator[int]:
        """All leaves, the nearest first: one queue holds the branches of every tree, and the
        next is the one whose planes are missed by the least sum of squares."""
        along = (self.normals @ point).tolist()
        queue = [(0.0, tree, 1, 0) for tree in range(self.trees)]
        while queue:
            miss, tree, node, level = heapq.heappop(queue)
            while level < self.depth:
                side = along[tree][level] - self.offsets[tree, node]
                level += 1
                heapq.heappush(queue, (miss + side * side, tree, 2 * node + int(side <= 0), level))
                node = 2 * node + int(side > 0)
            yield node - self.width + tree * self.width

    def leaves_needed(self, sample: np.ndarray, k: int, recall: float, seed: int) -> int:
        """How many leaves find this share of the ``k`` nearest sampled vectors of sampled vectors.

        Among all vectors of a larger table the nearest are nearer, so they need no more.
        """
        trials = np.random.default_rng(seed).permutation(len(sample))[:TRIALS]
        leaves, needed = self.leaves_of(sample), []
        for trial in trials:
            near = sample @ sample[trial]
            near[trial] = -np.inf
            others = np.argsort(-near)[: min(k, len(sample) - 1)]
            missing = {int(other): set(leaves[other].tolist()) for other in others}
            for n, leaf in enumerate(self.search(sample[trial]), start=1):
                for other in [o for o, theirs in missing.items() if leaf in theirs]:
                    del missing[other]
                    needed.append(n)
                if not missing:
                    break
        return int(np.quantile(needed, recall, method="higher")) if needed else self.trees


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _rows(column: pa.Array) -> np.ndarray:
    """A list column as a matrix in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``key`` and ``vector`` (doubles) of the rows that have a direction: no nulls, only finite components, not all 0."""
    vector = F.col(column).cast("array<double>")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (
        vectors.select(F.col(key).cast("bigint").alias(key), vector.alias("vector"))
        .where(F.col(key).isNotNull() & F.col("vector").isNotNull() & ~odd)
        .where(F.exists("vector", lambda x: x != 0))
    )


def leaves_together(leaves: int, vectors: int, part_vectors: int) -> int:
    """How many neighbouring leaves of a tree make one part: as many as fit, both numbers being powers of 2.

    A query gets its nearest from each part, so few parts keep the results from growing faster than the table.
    """
    together = max(1, leaves // TREE_PARTS)
    while together > 1 and vectors * together > part_vectors * leaves:
        together //= 2
    return together


def _cosines(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows in full precision."""
    cosine = np.empty(len(of_a))
    for at in range(0, len(of_a), PAIRS):
        x, y = a[of_a[at : at + PAIRS]], b[of_b[at : at + PAIRS]]
        cosine[at : at + PAIRS] = np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))
    return cosine


def nearest_in_part(queries: pd.DataFrame, others: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` nearest ``others`` of each query, of those in its ``leaves``; ties go to the smaller ``least``."""
    if not len(queries) or not len(others):
        return pd.DataFrame({"asked": [], "class": [], "least": [], "score": []})
    others = others.sort_values("leaf")
    mine, theirs = _matrix(queries["data"]), _matrix(others["data"])
    asking, directions = _unit(mine), _unit(theirs)
    ids, least = others["class"].to_numpy(), others["least"].to_numpy()
    visited = np.concatenate(queries["leaves"].to_numpy())
    visitors = np.repeat(np.arange(len(queries)), queries["leaves"].str.len())[np.argsort(visited, kind="stable")]
    visited.sort()
    score, found = np.full((len(queries), n), -np.inf), np.zeros((len(queries), n), np.int64)  # the best first
    for leaf in np.unique(visited):
        begin, end = np.searchsorted(others["leaf"], [leaf, leaf + 1])
        first, last = np.searchsorted(visited, [leaf, leaf + 1])
        step = max(1, PRODUCTS // max(1, end - begin))
        for at in range(first, last if begin < end else first, step):
            rows = visitors[at : min(at + step, last)]
            near = asking[rows] @ directions[begin:end].T
            reached = score[rows, -1]
            if end - begin > n:
                reached = np.maximum(reached, np.partition(near, -n, axis=1)[:, -n])
            query, other = np.nonzero(near >= reached[:, None] - ROUNDING)
            changed, query = np.unique(rows[query], return_inverse=True)
            cosine = _cosines(mine, theirs, changed[query], other + begin)
            query = np.concatenate([np.repeat(np.arange(len(changed)), n), query])
            other = np.concatenate([found[changed].ravel(), other + begin])
            cosine = np.concatenate([score[changed].ravel(), cosine])
            order = np.lexsort((least[other], -cosine, query))
            order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < n]
            score[changed], found[changed] = cosine[order].reshape(-1, n), other[order].reshape(-1, n)
    query, rank = np.nonzero(score > -np.inf)
    other = found[query, rank]
    return pd.DataFrame({"asked": queries["class"].to_numpy()[query], "class": ids[other], "least": least[other], "score": score[query, rank]})


def nearest_classes(scored: DataFrame, n: int) -> DataFrame:
    """The ``n`` best of the vectors that each was compared with, once each; ties go to the smaller ``least``.

    Keys are joined to these only, so that join grows with the queries, not with what they are compared with.
    """
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "least")
    once = scored.groupBy("asked", "class", "least").agg(F.max("score").alias("score"))
    return once.withColumn("n", F.row_number().over(best)).where(F.col("n") <= n).drop("n")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    key: str = "vec_id",
    column: str = "embedding",
    trees: int = 8,
    recall: float = 0.95,
    seed: int = 7,
) -> DataFrame:
    """For each row that ``is_query`` (over ``key``) selects, the ``k`` nearest others found, by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the cosine in
    double precision of the vectors as given; ties go to the smaller key. Rows
    without a key or a direction (see ``usable_vectors``) take no part. Vectors must
    have one length. Rows with the same key as the query are its own; a key with
    several vectors is searched with each.

    The trees are built on ``SAMPLE_VECTORS`` vectors, and every vector is put into
    its leaf in each tree. A query takes the nearest leaves that a common queue over all
    trees finds, and is compared exactly with all vectors there. How many leaves, the
    sample tells: as many as find the share ``recall`` of the neighbours within it. So
    clustered vectors take few leaves, and random ones, where no direction helps the
    search, take many; their share of all leaves falls as the table grows.
    Equal vectors are one until the end, where the ``k`` + 1 smallest keys of each are
    enough, so that copies can't fill a leaf. Neighbouring leaves are searched together,
    as many as one task can hold, and give a query its nearest in all of them; a leaf
    too large for a task is split.
    """
    ship_package(vectors.sparkSession)
    usable = usable_vectors(vectors, key, column)
    first = F.row_number().over(Window.partitionBy("vector").orderBy(key))
    distinct = numbered(
        usable.distinct().withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list(key)).alias("keys")),
        "class",
        "distinct-vectors",
    )
    asked = staged(usable.where(is_query).distinct().join(distinct, "vector").select(F.col(key).alias("query_id"), "class"), "queries")

    n_distinct = distinct.count()
    sample = hash_sample(distinct.select("vector"), SAMPLE_VECTORS, n_distinct, "vector").toPandas()["vector"]
    points = _unit(np.array(sample.tolist())) if len(sample) else np.zeros((0, 1))
    forest = Forest(points, trees, min(n_distinct // LEAF_VECTORS, len(points) // LEAF_SAMPLE), seed)
    search_leaves = forest.leaves_needed(points, k, recall, seed)
    part_vectors = max(1, PART_BYTES // (8 * points.shape[1]))
    together = leaves_together(forest.width, n_distinct, part_vectors)
    chunks = math.ceil(n_distinct / forest.width / part_vectors) or 1
    blocks = math.ceil(asked.select("class").distinct().count() / part_vectors) or 1

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, ids, least = _rows(batch.column(1)), batch.column(0).to_numpy(), batch.column(2)
                leaves = forest.leaves_of(_unit(rows))
                data = [row.tobytes() for row in rows]
                for leaf in leaves.T:
                    part = pa.array(leaf // together * chunks + ids % chunks)
                    for block in range(blocks):
                        columns = [part, pa.array([block] * len(ids)), pa.array(ids), pa.array(data), pa.array(leaf), least]
                        yield pa.RecordBatch.from_arrays(columns, [*names, "leaf", "least"])

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, row in zip(batch.column(0).to_pylist(), _rows(batch.column(1)) if batch.num_rows else (), strict=True):
                found = np.sort(list(islice(forest.search(row / np.linalg.norm(row)), search_leaves)))
                parts, begin = np.unique(found // together, return_index=True)
                leaves = pa.ListArray.from_arrays(pa.array([*begin, len(found)], pa.int32()), pa.array(found))
                same = [pa.array([value] * len(parts)) for value in (n % blocks, n, row.tobytes())]
                for chunk in range(chunks):
                    yield pa.RecordBatch.from_arrays([pa.array(parts * chunks + chunk), *same, leaves], [*names, "leaves"])

    def compare(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return nearest_in_part(queries, others, k + 2)

    names, schema = ["part", "block", "class", "data"], "part bigint, block bigint, class bigint, data binary"
    of_queries = distinct.join(asked.select("class").distinct(), "class", "left_semi").select("class", "vector").mapInArrow(probes, f"{schema}, leaves array<bigint>")
    of_all = distinct.select("class", "vector", F.col("keys")[0]).mapInArrow(members, f"{schema}, leaf bigint, least bigint")
    scored = (
        of_queries.groupBy("part", "block")
        .cogroup(of_all.groupBy("part", "block"))
        .applyInPandas(compare, "asked bigint, class bigint, least bigint, score double")
    )
    scored = (
        nearest_classes(scored, k + 1)
        .join(distinct.select("class", "keys"), "class")
        .select("asked", "score", F.explode("keys").alias(key))
    )
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (
        asked.join(staged(scored, "nearest-vectors"), asked["class"] == F.col("asked"))
        .where(F.col("query_id") != F.col(key))
        .groupBy("query_id", key)
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(by_query))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", key, "score")
    )
