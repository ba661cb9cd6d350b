"""Whole-message counting per slot, versioned cells and their current view.

A slot's count of a message is written as a cell versioned by the slot's start
time. A write is a put, so a message's visible value is its count in the last
slot that contained it; counts never accumulate across slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.cells import bytes_to_long, long_to_bytes
from logweir.functions.slots import DEFAULT_CLOCK, SlotClock
from logweir.operators.ordering import running_sums
from logweir.session import cut_lineage

CELL_KEY = ["row_key", "family", "qualifier"]
DEFAULT_FAMILY = "cf"
DEFAULT_QUALIFIER = "pv"
# Messages that a sketch tracks: counts are off by at most 0.035 % of all rows.
TRACKED_MESSAGES = 10_000


def count_messages(messages: DataFrame) -> DataFrame:
    """``batch_id, message, pv``: rows of each slot with exactly that message.

    One shuffle: partial counts per task, then a final merge keyed on
    (slot, message).
    """
    return messages.groupBy("batch_id", "message").agg(F.count(F.lit(1)).alias("pv"))


def to_cells(
    counts: DataFrame,
    family: str = DEFAULT_FAMILY,
    qualifier: str = DEFAULT_QUALIFIER,
    clock: SlotClock = DEFAULT_CLOCK,
) -> DataFrame:
    """Counts as cells: ``row_key, family, qualifier, value, version_ms, batch_id``.

    The version is the slot's start in epoch milliseconds, so replaying a slot
    rewrites identical cells.
    """
    return counts.select(
        F.col("message").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        long_to_bytes("pv").alias("value"),
        clock.start_ms(F.col("batch_id")).alias("version_ms"),
        F.col("batch_id"),
    )


def current_cells(cells: DataFrame, order: tuple[str, ...] = ("version_ms",), keep: tuple[str, ...] = ()) -> DataFrame:
    """The newest version of each cell, as readers of the store see it.

    ``order`` lists the columns compared to pick the newest row, most
    significant first; ``keep`` lists further columns carried from that row.
    """
    carried = [c for c in (*order, *keep, "value") if c in cells.columns]
    seen = []
    for c in carried:
        if c not in seen:
            seen.append(c)
    newest = cells.groupBy(*CELL_KEY).agg(F.max(F.struct(*seen)).alias("_c"))
    return newest.select(*CELL_KEY, *[F.col(f"_c.{c}").alias(c) for c in seen])


def decode_cells(newest: DataFrame) -> DataFrame:
    """Newest cells written from counts, with pv decoded and the slot carried."""
    return newest.select(
        *CELL_KEY,
        bytes_to_long("value").alias("pv"),
        "version_ms",
        F.col("batch_id").alias("last_batch_id"),
    )


def cell_view(cells: DataFrame) -> DataFrame:
    """Current view of cells written from counts: pv decoded, slot carried."""
    return decode_cells(current_cells(cells, order=("version_ms", "batch_id")))


def message_view(counts: DataFrame, clock: SlotClock = DEFAULT_CLOCK,
                 family: str = DEFAULT_FAMILY, qualifier: str = DEFAULT_QUALIFIER) -> DataFrame:
    """Per message, pv and slot of the last slot containing it, from counts."""
    latest = counts.groupBy("message").agg(F.max(F.struct("batch_id", "pv")).alias("_c"))
    return latest.select(
        F.col("message").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.col("_c.pv").alias("pv"),
        F.col("_c.batch_id").alias("last_batch_id"),
        clock.start_ms(F.col("_c.batch_id")).alias("version_ms"),
    )


def store_current_view(store: DataFrame) -> DataFrame:
    """Newest version per stored cell, value as hex and as a count, version count."""
    agg = store.groupBy(*CELL_KEY).agg(
        F.max(F.struct("version_ms", "value")).alias("_c"),
        F.count_distinct("version_ms").alias("n_versions"),
    )
    return agg.select(
        *CELL_KEY,
        F.col("_c.version_ms").alias("version_ms"),
        F.hex("_c.value").alias("value_hex"),
        bytes_to_long("_c.value").alias("count"),
        "n_versions",
    )


def merge_cells(store: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Current view after adding new cell versions to a store; nothing is deleted.

    On equal versions the new cell wins; a stored version later than the new
    ones stays current.
    """
    union = store.select(*CELL_KEY, "value", "version_ms", F.lit(0).alias("_rank"), F.lit("store").alias("source")).unionByName(
        new_cells.select(*CELL_KEY, "value", "version_ms", F.lit(1).alias("_rank"), F.lit("new").alias("source"))
    )
    cur = current_cells(union, order=("version_ms", "_rank"), keep=("source",))
    return cur.select(*CELL_KEY, "version_ms", bytes_to_long("value").alias("count"), "source")


def wide_rows(store: DataFrame) -> DataFrame:
    """Each row key's current cells as ``family -> qualifier -> (value, version_ms)``.

    The maps are built per row key, whose size is its number of cells.
    """
    cur = current_cells(store)
    per_family = cur.groupBy("row_key", "family").agg(
        F.map_from_entries(
            F.collect_list(F.struct("qualifier", F.struct("value", "version_ms")))
        ).alias("qualifiers")
    )
    return per_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "qualifiers"))).alias("cells")
    )


def top_messages_per_batch(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest counts of each slot, ties by message in code-point order.

    Spark plans ``row_number() <= k`` with a group limit before the shuffle, so
    only k rows per slot and task are exchanged.
    """
    w = Window.partitionBy("batch_id").orderBy(F.col("pv").desc(), F.col("message").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("batch_id", F.col("rank").cast("int"), "message", "pv")
    )


def top_current_messages(view: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` messages with the highest visible count.

    ``orderBy().limit()`` keeps a bounded top-k per task; ranks are numbered on
    the k survivors only.
    """
    top = view.select(F.col("row_key").alias("message"), "pv", "last_batch_id").orderBy(
        F.col("pv").desc(), F.col("last_batch_id").desc(), F.col("message").asc()
    ).limit(k)
    w = Window.orderBy(F.col("pv").desc(), F.col("last_batch_id").desc(), F.col("message").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "message", "pv", "last_batch_id")


def view_by_batch(counts: DataFrame) -> DataFrame:
    """The visible cell table after each slot: cells, total, updated and new cells.

    Each (message, slot) count contributes the change it makes to the total;
    the per-slot changes are then summed cumulatively. The per-message window
    spans the slots a message appears in, and the running sums over slots are
    computed per bucket of slots, so neither grows with the record volume.
    """
    w = Window.partitionBy("message").orderBy("batch_id")
    changes = counts.select(
        "batch_id",
        (F.col("pv") - F.coalesce(F.lag("pv").over(w), F.lit(0))).alias("delta"),
        F.lag("pv").over(w).isNull().cast("bigint").alias("is_new"),
    )
    per_batch = changes.groupBy("batch_id").agg(
        F.sum("delta").alias("delta"),
        F.count(F.lit(1)).alias("n_updated"),
        F.sum("is_new").alias("n_new"),
    )
    # One row per slot, read twice below: checkpoint it rather than decode twice.
    per_batch = cut_lineage(per_batch)
    totals = running_sums(per_batch, "batch_id", {"n_new": "n_cells", "delta": "sum_pv"})
    return totals.select(
        "batch_id",
        F.col("n_cells").cast("bigint"),
        F.col("sum_pv").cast("bigint"),
        F.col("n_updated").cast("bigint"),
        F.col("n_new").cast("bigint"),
    )


def lifetime_counts(messages: DataFrame) -> DataFrame:
    """Running totals over all slots: the accumulation per-slot counting avoids."""
    return messages.groupBy("message").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )


def first_seen(messages: DataFrame) -> DataFrame:
    """Each message once, at its earliest slot, smallest partition then offset."""
    first = messages.groupBy("message").agg(F.min(F.struct("batch_id", "partition", "offset")).alias("_f"))
    return first.select(
        "message",
        F.col("_f.batch_id").alias("first_batch_id"),
        F.col("_f.partition").alias("first_partition"),
        F.col("_f.offset").alias("first_offset"),
    )


def approx_distinct_per_batch(bodies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct bodies per slot and topic, estimated with HyperLogLog++ sketches."""
    return bodies.groupBy("batch_id", "topic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("body", rsd).cast("double").alias("approx_distinct"),
    )


def message_sketches(messages: DataFrame, *by: str, tracked: int = TRACKED_MESSAGES) -> DataFrame:
    """``by``, ``n`` and ``sketch``: each group's rows and a sketch of its frequent messages.

    A sketch has a bounded size, whatever the number of distinct messages, and sketches can be
    merged: saved by hour, say, they answer for any span of hours without the messages.
    All sketches to be merged need the same ``tracked``.
    """
    sketch = F.call_function("approx_top_k_accumulate", F.col("message"), F.lit(tracked))
    return messages.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), sketch.alias("sketch"))


def heavy_hitters(sketches: DataFrame, min_share: float = 0.005, tracked: int = TRACKED_MESSAGES) -> DataFrame:
    """Messages making up more than ``min_share`` of all rows that ``message_sketches`` saw, with their share.

    A count is never below the true one, so none of these messages is missed, and
    at most 3.5 / ``tracked`` of all rows above it.
    """
    merged = sketches.where("n > 0").groupBy(F.lit("all")).agg(  # no group without rows, which could not be merged
        F.sum("n").alias("total"), F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(tracked)).alias("sketch")
    )
    most = min(tracked, int(2 / min_share) + 1)  # no more messages can have such a share
    found = merged.select(
        "total", F.explode(F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(most))).alias("found")
    )
    return found.where(F.col("found.count") > F.col("total") * min_share).select(
        F.col("found.item").alias("message"),
        F.col("found.count").cast("double").alias("est_count"),
        (F.col("found.count") / F.col("total")).cast("double").alias("share"),
    )
