"""The trie of conversations that begin alike, for sharing the work on common beginnings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweir.llm.staging import staged
from logweir.operators.joins import bounded_broadcast
from logweir.session import ship_package

# Conversations that one task sorts, and turns that one padded matrix holds of each.
SHARD_ROWS, COLUMNS = 1 << 15, 32

# In place of the shard where a node starts.
WHOLE, NO_PARENT = -1, -2
SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
NODE_COLUMNS = ["shard", "start", "parent_start", "depth", "conv", "parent", *SUMS]
NODE_SCHEMA = ", ".join(f"{c} bigint" for c in NODE_COLUMNS) + ", ends binary"


def _turn_lists(turns: DataFrame, key: str, members: DataFrame | None) -> DataFrame:
    """Per conversation its turns in order: ``ids``, two hashes each, and ``sizes``, the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("bigint").alias("size"),
    )
    rows = turns.select(F.col(key).cast("bigint").alias("conv"), turn.alias("t"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col(key).cast("bigint").alias("conv")).distinct(), allowMissingColumns=True)
    lists = rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return lists.select(
        "conv", F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("ids"), F.transform("t", lambda t: t["size"]).alias("sizes")
    )


def _sorted_by_path(turn: np.ndarray, begins: np.ndarray, lengths: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of conversations by their turns, then ``conv``, and how many first turns each shares with the one before.

    ``turn`` numbers all turns from 1. They are laid out in padded matrices of
    ``COLUMNS`` turns, the shorter conversations ending in zeros. Only conversations
    that reach a matrix are in it, so that one long conversation costs no more than
    its own turns.
    """

    def padded(rows: np.ndarray, column: int) -> np.ndarray:
        places = column + np.arange(COLUMNS)
        inside = places < lengths[rows, None]
        return np.where(inside, turn[np.where(inside, begins[rows, None] + places, 0)], 0)

    order = np.argsort(conv, kind="stable")
    deepest = int(lengths.max()) // COLUMNS * COLUMNS
    for column in range(deepest, -1, -COLUMNS):  # the last turns first: each sort keeps the order of equal rows
        reaches = lengths[order] > column
        rows = order[reaches]
        order = np.concatenate([order[~reaches], rows[np.lexsort(padded(rows, column).T[::-1])]])
    shared, alike = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for column in range(0, deepest + 1, COLUMNS):  # `alike` has the same turns as the row before it up to here
        rows, before = order[alike], order[alike - 1]
        changed = np.logical_or.accumulate(padded(rows, column) != padded(before, column), axis=1)
        shared[alike] += (~changed).sum(1)
        alike = alike[~changed[:, -1] & (lengths[rows] > column + COLUMNS)]
    shared[1:] = np.minimum(shared[1:], np.minimum(lengths[order[1:]], lengths[order[:-1]]))
    return order, shared


def _shard_nodes(table: pa.Table, ranks: dict[int, int], shared_with: np.ndarray, through: np.ndarray) -> pa.Table:
    """All nodes above the conversations of one shard.

    A node may go on in the next shards: then ``start`` is the rank of the shard where
    it starts, which with its depth names it, and ``ends`` is text yet to be hashed.
    ``shared_with[s]`` is how many first turns the first conversation of shard s
    shares with the last one before it (-1 at both ends), and ``through[s]`` how many
    all of shard s share with that one. Every count is a sum of what
    each conversation adds beyond the one before it, so the parts of a node add up.
    """
    rank = ranks[table["shard"][0].as_py()]
    conv, ids, sizes = (table[name].combine_chunks() for name in ("conv", "ids", "sizes"))
    conv, lengths = conv.to_numpy(), sizes.value_lengths().to_numpy().astype(np.int64)
    ids, sizes = ids.flatten().to_numpy(), sizes.flatten().to_numpy()
    begins = np.cumsum(lengths) - lengths
    a, b = ids[::2], ids[1::2]
    by_hash = np.lexsort([b, a])
    turn = np.ones(len(a) + 1, np.int64)  # numbers in the order of the hashes
    turn[by_hash[1:]] += np.cumsum((np.diff(a[by_hash]) != 0) | (np.diff(b[by_hash]) != 0))

    order, shared = _sorted_by_path(turn, begins, lengths, conv)
    shared[0] = shared_with[rank]
    after = np.append(shared[1:], shared_with[rank + 1])
    conv, begins, lengths = conv[order], begins[order], lengths[order]
    ends_a_leaf = after < lengths
    total = np.append(0, np.cumsum(sizes))
    shared_end = total[begins + np.maximum(shared, 0)]

    parts = []
    above = (np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, NO_PARENT))  # first rows, conversations and starts of the nodes one turn up
    for depth in range(int(lengths.max()) + 1):
        rows = np.flatnonzero(lengths >= depth)
        first = np.flatnonzero((shared[rows] < depth) | (rows == 0))
        last = np.append(first[1:], len(rows)) - 1
        from_before = (rows[first] == 0) & (shared[0] >= depth)
        goes_on = from_before | (rows[last] == len(conv) - 1) & (after[-1] >= depth)
        start = np.where(goes_on, rank, WHOLE)
        if from_before[0]:
            start[0] = np.flatnonzero(through[:rank] < depth)[-1]
        up = np.searchsorted(above[0], rows[first], "right") - 1
        smallest = np.minimum.reduceat(conv[rows], first)
        before = total[begins[rows] + max(0, depth - 1)]
        ending = lengths[rows] == depth
        sums = [
            np.add.reduceat(values.astype(np.int64), first)
            for values in (
                np.ones(len(rows)),
                (lengths[rows] > depth) & (shared[rows] <= depth),
                ends_a_leaf[rows],
                np.maximum(shared_end[rows] - before, 0),
                ending,
            )
        ]
        ends = []
        for at, n, unfinished in zip(first.tolist(), sums.pop().tolist(), goes_on.tolist(), strict=True):
            text = ",".join(map(str, conv[rows[at : at + n]].tolist())).encode()
            ends.append(text if unfinished else hashlib.sha256(text).digest())
        fixed = np.full(len(first), rank), start, above[2][up], np.full(len(first), depth), smallest, above[1][up]
        parts.append(pa.RecordBatch.from_arrays([*map(pa.array, (*fixed, *sums)), pa.array(ends, pa.binary())], [*NODE_COLUMNS, "ends"]))
        above = rows[first], smallest, start
    return pa.Table.from_batches(parts)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the parts of nodes, which come node by node and in the order of shards."""
    node, digest, empty = None, hashlib.sha256(), True

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": digest.digest()}], batch.schema)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or (part["start"], part["depth"]) != (node["start"], node["depth"]):
                if node:
                    yield finished()
                node, digest, empty = part, hashlib.sha256(), True
            else:
                node |= {c: node[c] + part[c] for c in SUMS} | {"conv": min(node["conv"], part["conv"])}
            if part["ends"]:
                digest.update(part["ends"] if empty else b"," + part["ends"])
                empty = False
    if node:
        yield finished()


def prefix_trie(turns: DataFrame, key: str = "conv_id", members: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each different beginning that conversations have: a node of their trie.

    ``turns`` has a row per turn: ``key`` (long), ``turn``, ``role`` and ``text``. Turns
    are equal if role and text are; a null counts as empty. They are ordered by
    ``turn``, nulls first, equal numbers by a hash of the turn; repeated rows are turns
    of their own. ``members`` may name conversations (in ``key``) that have no turns.
    Rows without a key are left out, other columns ignored. The root has no turn and
    all conversations; without any there is no root.

    Returns ``key`` (the smallest conversation that begins so), ``depth``, ``parent``
    (that of the beginning one turn shorter; null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes from here on), ``saved_bytes`` (text
    that need not be processed again if every node from here on is processed once) and
    ``ends_sha256``: a checksum of the conversations that end here, as rising numbers
    joined by commas.

    Turns become pairs of 64-bit hashes before anything is shuffled. Conversations are
    sorted into shards by their turns and then their key, so that copies spread over
    shards; nodes that cross shards are added up from a part per shard. One
    conversation's hashes, 24 bytes a turn, must fit into a task, but never its texts.
    """
    spark = turns.sparkSession
    ship_package(spark)
    lists = staged(_turn_lists(turns, key, members), "turn-lists")
    shards = max(1, -(-lists.count() // shard_rows))
    sharded = staged(lists.repartitionByRange(shards, "ids", "conv").withColumn("shard", F.spark_partition_id()), "turn-shards")

    def shared(x: str, y: str) -> Column:
        """How many first turns two lists of ids have in common."""
        same = F.zip_with(x, y, lambda a, b: a.eqNullSafe(b))
        differs = F.array_position(same, False)
        return F.floor(F.when(differs > 0, differs - 1).otherwise(F.size(same)) / 2)

    bounds = (
        sharded.groupBy("shard")
        .agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
        .withColumn("before", F.lag("high").over(Window.orderBy("shard")))  # a row per shard
        .select("shard", F.coalesce(shared("before", "low"), F.lit(-1)).alias("shared"), shared("low", "high").alias("within"))
        .orderBy("shard")
        .collect()
    )
    ranks = {r["shard"]: rank for rank, r in enumerate(bounds)}
    shared_with = np.array([r["shared"] for r in bounds] + [-1], np.int64)
    through = np.array([min(r["shared"], r["within"]) for r in bounds], np.int64)

    def shard_nodes(table: pa.Table) -> pa.Table:
        return _shard_nodes(table, ranks, shared_with, through)

    nodes = staged(sharded.groupBy("shard").applyInArrow(shard_nodes, NODE_SCHEMA), "trie-nodes")

    across = nodes.where(F.col("start") != WHOLE).repartition("start", "depth").sortWithinPartitions("start", "depth", "shard")
    across = staged(across.mapInArrow(_joined, NODE_SCHEMA), "trie-nodes-across")
    parents = across.select(F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"), F.col("conv").alias("joined_parent"))
    return (
        nodes.where(F.col("start") == WHOLE)
        .unionByName(across)
        .join(bounded_broadcast(parents), ["parent_start", "depth"], "left")
        .select(
            F.col("conv").alias(key),
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("joined_parent", "parent")).alias("parent"),
            *SUMS,
            F.lower(F.hex("ends")).alias("ends_sha256"),
        )
    )
