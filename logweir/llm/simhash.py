"""Near duplicates by SimHash: fingerprints, links within a few bits, and their components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.components import connected_components
from logweir.llm.staging import slices, staged, utf8
from logweir.session import ship_package

BITS = 64
HASH_SEED = 42
# Shingles whose hashes are held at a time.
CHUNK = 1 << 16
# Fingerprints compared pair by pair within one bucket; fuller buckets go by midpoints.
PAIRWISE_MAX = 12


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text in UTF-8; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    bit is set if it is set in more than half of the shingles' XXH64 hashes;
    repeated shingles count each time. A text with fewer words than a shingle is
    one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for begin in range(0, n, CHUNK):
        part = words[begin : min(begin + CHUNK, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, shingles)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, key: str, shingle_words: int) -> DataFrame:
    """Columns ``key`` and ``fingerprint`` for every row of ``docs`` (``key``, ``text``)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = [fingerprint(t, shingle_words) for t in utf8(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.int64())], [key, "fingerprint"])

    return docs.select(F.col(key).cast("bigint").alias(key), F.col("text").cast("string")).mapInArrow(
        run, f"{key} bigint, fingerprint bigint"
    )


def _ring_masks(segments: int, length: int) -> list[int]:
    """For each start on the ring of segments, the bits of ``length`` segments from there, as signed longs."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    one = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(segments)]
    masks = [sum(one[(start + i) % segments] for i in range(length)) for start in range(segments)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _chain_holds(diff: Column, start: Column, segments: int, max_bits: int) -> Column:
    """Whether each run of segments from ``start`` keeps within its share of ``max_bits``."""
    holds = F.lit(True)
    for length in range(1, segments + 1):
        mask = F.element_at(F.array(*map(F.lit, _ring_masks(segments, length))), start + 1)
        holds &= F.bit_count(diff.bitwiseAND(mask)) <= length * max_bits // segments
    return holds


def linked_fingerprints(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``max_bits`` (1 or 2) of each other.

    ``prints`` holds each ``fingerprint`` once. The 64 bits form a ring of
    segments. If two fingerprints differ in at most ``max_bits`` bits, then from
    some segment on, every run of ``l`` segments differs in at most ``l *
    max_bits / segments`` bits. So the first few segments from there are equal:
    they form the bucket key. In a bucket, a pair must keep every longer run
    within its budget before all bits are compared.

    A bucket can be crowded, as when one text has very many near copies. Its
    fingerprints are linked through midpoints instead, without forming pairs:
    each is listed under itself and its 64 neighbours at one bit. Two share an
    entry exactly if they differ in at most 2 bits, and an entry has at most 65
    members, however many copies there are.
    """
    if not 1 <= max_bits <= 2 or segments <= max_bits:
        raise ValueError("max_bits must be 1 or 2, and segments larger")
    exact = next(n for n in range(segments, 0, -1) if n * max_bits // segments == 0)
    fp = F.col("fingerprint")
    keyed = prints.select(
        fp, F.posexplode(F.array(*(fp.bitwiseAND(F.lit(m)) for m in _ring_masks(segments, exact)))).alias("start", "bits")
    )
    sizes = staged(keyed.groupBy("start", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket-sizes")

    buckets = (
        keyed.join(sizes.where(F.col("n") <= PAIRWISE_MAX), ["start", "bits"])
        .groupBy("start", "bits")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    diff = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (
        buckets.select("start", "members", F.explode("members").alias("a"))
        .select("start", "a", F.explode(F.filter("members", lambda b: b > F.col("a"))).alias("b"))
        .where(_chain_holds(diff, F.col("start"), segments, max_bits))
        .where(F.bit_count(diff) <= max_bits)
        .select("a", "b")
    )

    crowded = keyed.join(sizes.where(F.col("n") > PAIRWISE_MAX), ["start", "bits"]).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit((1 << i) - (1 << BITS if i == BITS - 1 else 0)) for i in range(BITS)))
    entries = crowded.select(fp, F.explode(F.transform(flips, lambda b: fp.bitwiseXOR(b))).alias("midpoint"))
    shared = entries.groupBy("midpoint").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    if max_bits == 1:  # then the midpoint must be a fingerprint itself
        shared = shared.where(F.array_contains("members", F.col("midpoint"))).withColumn("hub", F.col("midpoint"))
    else:
        shared = shared.withColumn("hub", F.array_min("members"))
    stars = shared.select(F.col("hub").alias("a"), F.explode("members").alias("b")).where("a <> b")
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, key: str, shingle_words: int, max_bits: int, segments: int = 9) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` (long) and ``component_id``.

    ``docs`` needs the columns ``key`` and ``text``; others are ignored. Documents
    whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest key that can be reached over links, the
    document's own included. A null text is an empty one: fingerprint 0, linked
    like any other. Rows with equal keys stay separate rows. A null key is never
    smaller than another; a component of null keys alone has a null id.

    Copies share a fingerprint and count as one node from the start, so that
    links are sought only between different fingerprints.
    """
    prints = staged(with_fingerprints(docs, key, shingle_words), "fingerprints")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min(key).alias("first_key")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(nodes, max_bits, segments))
    rooted = staged(
        nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
            "fingerprint", "first_key", F.coalesce("root", "fingerprint").alias("root")
        ),
        "rooted-fingerprints",
    )
    smallest = staged(rooted.groupBy("root").agg(F.min("first_key").alias("component_id")), "components")
    components = staged(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(components, "fingerprint").select(key, "fingerprint", "component_id")
