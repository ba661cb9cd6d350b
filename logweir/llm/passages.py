"""Passages that several documents share, found by sorting suffixes that are split by prefix."""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.staging import slices, staged, utf8
from logweir.session import ship_package

# Words of the prefix that deals suffixes into subtrees, and suffixes from which one is chosen to stand for a passage.
PREFIX_WORDS, CHOICES = 8, 32
# Contexts whose suffixes make up one subtree in memory; larger groups are split by the longest prefix.
SUBTREE_CONTEXTS = 1000
BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Sums:
    """Hashes of any run of words, from running sums modulo 2 to the 64."""

    def __init__(self, words: Sequence[bytes]):
        size = 1 << (len(words) + 1).bit_length()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.inverse = _powers(INVERSE, size)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes * _powers(BASE, size)[: len(words)], out=self.sums[1:])

    def __call__(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[begins]) * self.inverse[begins]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def _runs(words: Sequence[bytes], window: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """The windows of a text in runs: prefix, context, number of windows, and where such runs begin.

    Of the suffixes that begin in a window's first words, the one whose prefix has
    the smallest hash stands for the window. Equal windows choose alike, so that
    they meet under one prefix. A run is a stretch of windows with one choice, its
    context all the words that they cover.
    """
    prefix, choices = min(PREFIX_WORDS, window), max(1, min(CHOICES, window - PREFIX_WORDS + 1))
    n = len(words) - window + 1
    if n < 1:
        return
    sums, begins = _Sums(words), np.arange(n + choices - 1)
    prefixes = sums(begins, begins + prefix)
    chosen = np.arange(n) + np.lib.stride_tricks.sliding_window_view(prefixes, choices).argmin(1)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    end = np.append(first[1:], n)
    contexts = sums(first, end - 1 + window)
    found = defaultdict(list)
    keys = zip(prefixes[chosen[first]].view(np.int64).tolist(), contexts.view(np.int64).tolist(), (end - first).tolist())
    for key, begin in zip(keys, first.tolist(), strict=True):
        found[key].append(begin)
    for key, starts in found.items():
        yield *key, starts


def _find_runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows = [
            (key, digest, *run)
            for key, digest, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), utf8(part.column(2)), strict=True)
            for run in _runs((text or b"").split(), window)
        ]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), RUN_TYPES, strict=True)], RUN_NAMES
            )


RUN_NAMES = ["doc", "digest", "prefix", "context", "n_windows", "starts"]
RUN_TYPES = [pa.int64()] * 4 + [pa.int32(), pa.list_(pa.int32())]
RUN_SCHEMA = "doc bigint, digest bigint, prefix bigint, context bigint, n_windows int, starts array<int>"


def _contexts(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of each run that a subtree needs, and one row per window of those with the longest prefix."""
    unpack = zstandard.ZstdDecompressor()
    for part in slices(batches, 64):
        out = []
        for doc, digest, packed, runs in zip(*(c.to_pylist() for c in part.columns), strict=True):
            words = unpack.decompress(packed).split()
            for run in runs:
                starts, n = run["starts"], run["n_windows"]
                if run["is_large"]:
                    for i in range(n):
                        text = b" ".join(words[starts[0] + i : starts[0] + i + window])
                        full = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)
                        out.append((xxhash.xxh64_intdigest(text) - (1 << 63), full, doc, digest, 1, [s + i for s in starts], None))
                else:
                    text = b" ".join(words[starts[0] : starts[0] + n - 1 + window])
                    out.append((run["prefix"], 0, doc, digest, n, starts, text))
        if out:
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), CONTEXT_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, CONTEXT_NAMES)


CONTEXT_NAMES = ["prefix", "rest", "doc", "digest", "n_windows", "starts", "words"]
CONTEXT_TYPES = [pa.int64()] * 4 + [pa.int32(), pa.list_(pa.int32()), pa.binary()]
CONTEXT_SCHEMA = "prefix bigint, rest bigint, doc bigint, digest bigint, n_windows int, starts array<int>, words binary"


def repeated_suffixes(contexts: Sequence[tuple[int, int, Sequence[bytes]]], depth: int) -> Iterator[tuple[int, int]]:
    """Which suffixes also begin in an earlier document, as (index of the context, place in it).

    ``contexts`` holds a document, the number of suffixes that begin there, and the
    words. Sorted, the suffixes are the leaves of their tree from left to right, and
    neighbours that agree in ``depth`` words hang below one inner node that deep.
    """
    leaves = sorted(
        (words[at : at + depth], doc, index, at)
        for index, (doc, n, words) in enumerate(contexts)
        for at in range(n)
    )
    for _, node in itertools.groupby(leaves, key=lambda leaf: leaf[0]):
        below = list(node)
        yield from ((index, at) for _, doc, index, at in below if doc > below[0][1])


def _subtrees(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Builds the subtree of each prefix from rows that are sorted by it."""
    rows = (row for part in slices(batches) for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
    out = []
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        members = list(group)
        for index, at in repeated_suffixes([(m[2], m[4], m[6].split()) for m in members], window):
            out.append((members[index][2], members[index][3], 1, [s + at for s in members[index][5]]))
        if len(out) > 10_000:
            yield _covers(out)
            out = []
    if out:
        yield _covers(out)


def _covers(rows: list[tuple[int, int, int, list[int]]]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], COVER_NAMES)


COVER_NAMES = ["doc", "digest", "n_windows", "starts"]
COVER_SCHEMA = "doc bigint, digest bigint, n_windows int, starts array<int>"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1)
    for part in slices(batches):
        texts = pa.array([pack.compress(t or b"") for t in utf8(part.column(2))], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["doc", "digest", "packed"])


def _cleaned(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for part in slices(batches, 64):
        out = []
        for doc, packed, covers in zip(*(c.to_pylist() for c in part.columns), strict=True):
            words = unpack.decompress(packed).split()
            change = np.zeros(len(words) + 1, np.int64)
            for cover in covers or ():
                begins = np.array(cover["starts"])
                np.add.at(change, begins, 1)
                np.add.at(change, begins + cover["n_windows"] - 1 + window, -1)
            kept = np.cumsum(change[:-1]) == 0
            text = b" ".join(itertools.compress(words, kept.tolist()))
            out.append((doc, len(words), int(len(words) - kept.sum()), text))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
            ["doc", "n_words", "n_removed", "kept"],
        )


def without_shared_passages(docs: DataFrame, key: str = "doc_id", window_words: int = 50) -> DataFrame:
    """Every document without the words that an earlier one has in a passage of ``window_words`` words.

    ``docs`` needs the columns ``key`` (long) and ``text``; others are ignored. Words
    are runs of anything but ASCII white space. A window is ``window_words``
    consecutive words; its words go if the same window begins in a document with a
    smaller key. All windows are judged on the texts as given. Returns ``key``,
    ``n_words``, ``n_removed`` and ``text``, the words that stay, joined by one space.
    A null text has no words. Documents without a key are neither compared nor cut;
    rows with equal keys don't cut each other.

    1. Suffixes are dealt out by prefix. Only prefixes that begin suffixes of
       several documents are looked into.
    2. Contexts that are equal word for word need no tree: the earliest document
       keeps the passage. So copies, however many, leave one context per prefix.
    3. Different contexts of one prefix form a subtree in one task; its nodes
       ``window_words`` deep are the repeats. Where a prefix has too many contexts for
       that, it is lengthened to the full window, so that each such node is a group of
       its own, which is aggregated on both sides of a shuffle.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.xxhash64(F.col("text").cast("string")).alias("digest"), F.col("text").cast("string"))
    packed = staged(texts.mapInArrow(_packed, "doc bigint, digest bigint, packed binary"), "packed-texts")
    runs = staged(texts.where("doc is not null").mapInArrow(partial(_find_runs, window=window_words), RUN_SCHEMA), "runs")

    several = runs.groupBy("prefix").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("prefix")
    shared = staged(runs.join(several, "prefix"), "shared-runs")
    contexts = staged(shared.groupBy("prefix", "context", "n_windows").agg(F.min("doc").alias("first")), "contexts")
    copies = shared.join(contexts, ["prefix", "context", "n_windows"])
    covered = copies.where("doc > first").select(*COVER_NAMES)

    sizes = staged(contexts.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "subtree-sizes")
    wanted = (
        copies.where("doc = first")
        .join(sizes, "prefix")
        .groupBy("doc", "digest")
        .agg(F.collect_set(F.struct("prefix", "n_windows", "starts", (F.col("n") > SUBTREE_CONTEXTS).alias("is_large"))).alias("runs"))
    )
    branches = staged(packed.join(wanted, ["doc", "digest"]).mapInArrow(partial(_contexts, window=window_words), CONTEXT_SCHEMA), "branches")
    small = (
        branches.where("words is not null")
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(partial(_subtrees, window=window_words), COVER_SCHEMA)
    )
    leaves = branches.where("words is null")
    nodes = staged(leaves.groupBy("prefix", "rest").agg(F.min("doc").alias("first")), "deep-nodes")
    large = leaves.join(nodes, ["prefix", "rest"]).where("doc > first").select(*COVER_NAMES)

    covers = (
        covered.unionByName(small)
        .unionByName(large)
        .groupBy("doc", "digest")
        .agg(F.collect_set(F.struct("n_windows", "starts")).alias("covers"))
    )
    return (
        packed.join(covers, ["doc", "digest"], "left")
        .select("doc", "packed", "covers")
        .mapInArrow(partial(_cleaned, window=window_words), "doc bigint, n_words bigint, n_removed bigint, kept binary")
        .select(F.col("doc").alias(key), "n_words", "n_removed", F.col("kept").cast("string").alias("text"))
    )
