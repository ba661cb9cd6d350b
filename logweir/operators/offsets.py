"""Consumer positions and offset accounting as aggregations over the record log.

Positions are ordinary tables (group, topic, partition, next_offset) that can
be read, edited and resumed from. Per-partition tables are small next to the
log (one row per partition, group or slot), so they are joined with a
size-checked broadcast; the log itself is only ever aggregated with map-side
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.positions import parse_position
from logweir.functions.topics import split_topic_list
from logweir.operators.joins import bounded_broadcast
from logweir.operators.ordering import dense_rank_from_zero

PARTITION_KEY = ["topic", "partition"]
POSITION_KEY = ["group_id", "topic", "partition"]


def latest_offsets(log: DataFrame) -> DataFrame:
    """End offset (largest + 1) and distinct offsets of each partition with records.

    ``count_distinct`` is planned as a first aggregation keyed on the offset as
    well, so a partition holding a large share of the log does not land on one
    reducer.
    """
    return log.groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct("offset").alias("n_records"),
    )


def partition_bounds(log: DataFrame) -> DataFrame:
    """First offset, end offset and distinct offsets per partition."""
    return log.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct("offset").alias("n_records"),
    )


def positions_at_slot(log: DataFrame, slot: int) -> DataFrame:
    """``topic, partition, next_offset`` from which every row of ``slot`` and later ones is read.

    Partitions without such rows stand at their end. Repeated deliveries can lie far
    back, so some rows of earlier slots may be read as well.
    """
    later = F.min(F.when(F.col("batch_id") >= slot, F.col("offset")))
    return log.groupBy(*PARTITION_KEY).agg(F.coalesce(later, F.max("offset") + 1).alias("next_offset"))


def first_positions(commits: DataFrame, partitions: DataFrame, log: DataFrame, group_id: str, topics: list[str]) -> DataFrame:
    """``topic, partition, next_offset`` for each of the broker's ``partitions`` without a usable position.

    A topic that the group never read starts at its end, so that nothing old is
    processed. In a topic that it has read, a partition without a position is new,
    and all its records are. The log is read only for topics of the first kind.
    """
    mine = commits.where((F.col("group_id") == group_id) & F.col("topic").isin(topics))
    read = [r.topic for r in mine.select("topic").distinct().collect()]  # at most the given topics
    missing = partitions.where(F.col("topic").isin(topics)).select(*PARTITION_KEY).distinct().join(
        valid_positions(mine), PARTITION_KEY, "left_anti"
    )
    ends = log.where(F.col("topic").isin([t for t in topics if t not in read])).groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("next_offset")
    )
    return missing.join(ends, PARTITION_KEY, "left").select(*PARTITION_KEY, F.coalesce("next_offset", F.lit(0)).cast("bigint").alias("next_offset"))


def next_versions(commits: DataFrame, group_id: str, positions: DataFrame) -> DataFrame:
    """Rows to add to stored positions so that ``group_id`` stands at ``positions``; none where it does already."""
    now = current_positions(commits.where(F.col("group_id") == group_id)).select(
        *PARTITION_KEY, F.col("next_offset").alias("_now"), F.col("znode_version").alias("_version")
    )
    moved = positions.join(now, PARTITION_KEY, "left").where(~F.col("_now").eqNullSafe(F.col("next_offset")))
    return moved.select(
        F.lit(group_id).alias("group_id"), *PARTITION_KEY, F.col("next_offset").cast("string").alias("next_offset"),
        F.current_timestamp().alias("committed_at"), F.coalesce(F.col("_version") + 1, F.lit(0)).alias("znode_version"),
    )


def batch_offset_ranges(log: DataFrame) -> DataFrame:
    """Half-open offset range and deliveries each slot took from each partition."""
    return log.groupBy("batch_id", *PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("n_records"),
    )


def current_positions(commits: DataFrame) -> DataFrame:
    """Each group's stored position per partition: the highest node version wins.

    ``next_offset`` is the parsed text or null when unusable; ``valid`` says which.
    """
    latest = commits.groupBy(*POSITION_KEY).agg(
        F.max(F.struct("znode_version", "committed_at", "next_offset")).alias("c")
    )
    parsed = parse_position(F.col("c.next_offset"))
    return latest.select(
        *POSITION_KEY,
        F.col("c.next_offset").alias("raw_text"),
        parsed.alias("next_offset"),
        parsed.isNotNull().alias("valid"),
        F.col("c.committed_at").alias("committed_at"),
        F.col("c.znode_version").alias("znode_version"),
    )


def valid_positions(commits: DataFrame) -> DataFrame:
    return current_positions(commits).where("valid").select(*POSITION_KEY, "next_offset")


def group_positions(commits: DataFrame, group_id: str, topic: str | None = None) -> DataFrame:
    """``topic, partition, next_offset`` of one group's usable positions."""
    pos = valid_positions(commits.where(F.col("group_id") == group_id))
    if topic is not None:
        pos = pos.where(F.col("topic") == topic)
    return pos.select(*PARTITION_KEY, "next_offset")


def read_from_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows at or after each partition's position; partitions without one are
    read from their first record."""
    pos = bounded_broadcast(positions.select(*PARTITION_KEY, "next_offset"))
    return (
        log.join(pos, PARTITION_KEY, "left")
        .where(F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(0)))
        .drop("next_offset")
    )


def distinct_offsets(log: DataFrame) -> DataFrame:
    return log.select(*PARTITION_KEY, "offset").distinct()


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Records at or after each valid position, and the position's state."""
    pos = valid_positions(commits)
    bounds = partition_bounds(log).select(*PARTITION_KEY, "first_offset", "end_offset")
    positioned = bounded_broadcast(pos.select(*PARTITION_KEY, "group_id", "next_offset"))
    lag = (
        distinct_offsets(log)
        .join(positioned, PARTITION_KEY)
        .where(F.col("offset") >= F.col("next_offset"))
        .groupBy(*POSITION_KEY)
        .agg(F.count(F.lit(1)).alias("lag_records"))
    )
    state = (
        F.when(F.col("end_offset").isNull(), F.lit("no_records"))
        .when(F.col("next_offset") < F.col("first_offset"), F.lit("behind_start"))
        .when(F.col("next_offset") > F.col("end_offset"), F.lit("past_end"))
        .otherwise(F.lit("ok"))
    )
    return (
        pos.join(bounds, PARTITION_KEY, "left")
        .join(lag, POSITION_KEY, "left")
        .select(
            *POSITION_KEY,
            "next_offset",
            "end_offset",
            F.coalesce("lag_records", F.lit(0)).cast("bigint").alias("lag_records"),
            state.alias("position_state"),
        )
    )


def group_lag_summary(commits: DataFrame, log: DataFrame) -> DataFrame:
    lag = consumer_lag(commits, log).groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("lag_records").alias("total_lag"),
        F.max("lag_records").alias("max_lag"),
        F.sum((F.col("position_state") != "ok").cast("bigint")).alias("n_not_ok"),
    )
    invalid = current_positions(commits).groupBy("group_id", "topic").agg(
        F.sum((~F.col("valid")).cast("bigint")).alias("n_invalid")
    )
    return invalid.join(lag, ["group_id", "topic"], "left").select(
        "group_id",
        "topic",
        F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
        F.coalesce("total_lag", F.lit(0)).cast("bigint").alias("total_lag"),
        F.col("max_lag").cast("bigint").alias("max_lag"),
        F.coalesce("n_not_ok", F.lit(0)).cast("bigint").alias("n_not_ok"),
        F.col("n_invalid").cast("bigint").alias("n_invalid"),
    )


def expired_positions(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Positions below the earliest retained offset of their partition."""
    bounds = partition_bounds(log).select(*PARTITION_KEY, "first_offset")
    return (
        valid_positions(commits)
        .join(bounds, PARTITION_KEY)
        .where(F.col("next_offset") < F.col("first_offset"))
        .select(*POSITION_KEY, "next_offset", "first_offset", (F.col("first_offset") - F.col("next_offset")).alias("skipped"))
    )


def positions_past_end(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Positions beyond their partition's end offset."""
    ends = log.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))
    return (
        valid_positions(commits)
        .join(ends, PARTITION_KEY)
        .where(F.col("next_offset") > F.col("end_offset"))
        .select(*POSITION_KEY, "next_offset", "end_offset", (F.col("next_offset") - F.col("end_offset")).alias("overshoot"))
    )


def subscriptions(settings: DataFrame, mode: str | None = "direct") -> DataFrame:
    """``app_name, group_id, topic, topic_pos`` for each configured topic."""
    s = settings if mode is None else settings.where(F.col("mode") == mode)
    return s.select(
        "app_name", "group_id", F.posexplode(split_topic_list("topics")).alias("topic_pos", "topic")
    )


def bootstrap_offsets(settings: DataFrame, commits: DataFrame, log: DataFrame) -> DataFrame:
    """Positions a direct-mode group starts from.

    A topic the group has committed keeps its valid stored positions; a topic it
    never committed starts at the end of each partition holding records.
    """
    subs = subscriptions(settings).select("group_id", "topic").distinct()
    committed_topics = commits.select("group_id", "topic").distinct()
    known = subs.join(committed_topics, ["group_id", "topic"], "left_semi")
    fresh = subs.join(committed_topics, ["group_id", "topic"], "left_anti")
    kept = valid_positions(commits).join(known, ["group_id", "topic"], "left_semi").select(
        *POSITION_KEY, "next_offset", F.lit(False).alias("bootstrapped")
    )
    ends = log.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset"))
    started = fresh.join(ends, "topic").select(*POSITION_KEY, "next_offset", F.lit(True).alias("bootstrapped"))
    return kept.unionByName(started)


def unpositioned_partitions(settings: DataFrame, commits: DataFrame, partitions: DataFrame) -> DataFrame:
    """Subscribed partitions of direct-mode groups with no usable position."""
    subs = subscriptions(settings).select("group_id", "topic").distinct()
    parts = subs.join(partitions.select(*PARTITION_KEY).distinct(), "topic")
    positions = valid_positions(commits).select(*POSITION_KEY)
    committed_topics = commits.select("group_id", "topic").distinct().withColumn("_has", F.lit(True))
    return (
        parts.join(positions, POSITION_KEY, "left_anti")
        .join(committed_topics, ["group_id", "topic"], "left")
        .select(
            *POSITION_KEY,
            F.when(F.col("_has").isNull(), F.lit("end")).otherwise(F.lit("beginning")).alias("start_from"),
        )
    )


def numbered_slots(ranges: DataFrame) -> DataFrame:
    """Slots holding rows, numbered 0, 1, ... in ascending order.

    Ranks come from windows per bucket of slots plus per-bucket counts, so no
    task orders all slots.
    """
    return dense_rank_from_zero(ranges.select("batch_id").distinct(), "batch_id")


def position_history(ranges: DataFrame, commit_every: int, group_id: str,
                     first_k: int = 0, base: DataFrame | None = None) -> DataFrame:
    """Every position published when committing after each ``commit_every``-th slot.

    ``ranges`` is :func:`batch_offset_ranges` of the consumed rows. Slots holding
    rows are numbered k = 0, 1, ...; slot k belongs to commit ``k // N``, which
    is published after slot ``(c + 1) * N - 1``. At each commit every partition
    read so far is published at its largest ``until_offset`` up to that slot, so
    quiet partitions keep their value and positions never move back.

    To continue from an earlier commit, pass the ranges after its slot with
    ``first_k`` = the number of slots it covered and ``base`` = its positions
    (``topic, partition, next_offset``); only the new commits are returned.

    Only equi-joins are used. The running maximum is a window per log partition
    over its commits, whose length is bounded by the number of slots, not by
    the number of records.
    """
    n = max(int(commit_every), 1)
    slots = numbered_slots(ranges).withColumn("k", F.col("k") + F.lit(int(first_k)))
    slots = slots.withColumn("commit_no", F.floor(F.col("k") / n).cast("bigint"))
    n_commits = (int(first_k) + slots.count()) // n  # scalars: commits completed so far
    first_new = int(first_k) // n
    commits = slots.where((F.col("k") + 1) % n == 0).select(
        "commit_no", F.col("batch_id").alias("commit_batch_id")
    )
    per_commit = (
        ranges.join(slots.select("batch_id", "commit_no"), "batch_id")
        .where(F.col("commit_no") < n_commits)
        .groupBy(*PARTITION_KEY, "commit_no")
        .agg(F.max("until_offset").alias("until_offset"))
    )
    if base is not None:
        seed = base.select(*PARTITION_KEY, F.lit(first_new - 1).cast("bigint").alias("commit_no"),
                           F.col("next_offset").alias("until_offset"))
        per_commit = per_commit.unionByName(seed)
    if n_commits <= first_new:
        return per_commit.where(F.lit(False)).select(
            F.lit(group_id).alias("group_id"), *PARTITION_KEY, "commit_no",
            F.lit(None).cast("bigint").alias("commit_batch_id"), F.col("until_offset").alias("next_offset"),
        )
    # Every commit from the partition's first one onward publishes it.
    spans = per_commit.groupBy(*PARTITION_KEY).agg(F.min("commit_no").alias("first_commit")).select(
        *PARTITION_KEY,
        F.explode(F.sequence(F.col("first_commit"), F.lit(n_commits - 1).cast("bigint"))).alias("commit_no"),
    )
    w = Window.partitionBy(*PARTITION_KEY).orderBy("commit_no").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.join(per_commit, [*PARTITION_KEY, "commit_no"], "left")
        .withColumn("next_offset", F.max("until_offset").over(w))
        .where(F.col("commit_no") >= first_new)
        .join(commits, "commit_no")
        .select(
            F.lit(group_id).alias("group_id"),
            *PARTITION_KEY,
            "commit_no",
            "commit_batch_id",
            "next_offset",
        )
    )


def last_positions(ranges: DataFrame, commit_every: int, group_id: str) -> DataFrame:
    """What :func:`last_commit` gives for :func:`position_history`, without the commits before.

    Every commit lists all partitions read so far, so the last one holds the
    largest ``until_offset`` of each up to its slot.
    """
    n = max(int(commit_every), 1)
    last = numbered_slots(ranges).where((F.col("k") + 1) % n == 0).agg(F.max("batch_id")).first()[0]
    slot = F.lit(last).cast("bigint")
    return (
        ranges.where(F.col("batch_id") <= slot)
        .groupBy(*PARTITION_KEY)
        .agg(F.max("until_offset").alias("next_offset"))
        .select(F.lit(group_id).alias("group_id"), *PARTITION_KEY, "next_offset", slot.alias("commit_batch_id"))
    )


def last_commit(history: DataFrame) -> DataFrame:
    """The positions published last, with the slot of each partition's last commit."""
    latest = history.groupBy("group_id", *PARTITION_KEY).agg(
        F.max(F.struct("commit_no", "commit_batch_id", "next_offset")).alias("c")
    )
    return latest.select(
        "group_id", *PARTITION_KEY, F.col("c.next_offset").alias("next_offset"), F.col("c.commit_batch_id").alias("commit_batch_id")
    )


def replay_after_restart(positions: DataFrame, log: DataFrame, group_id: str) -> DataFrame:
    """What a restart from stored positions reads again, per positioned partition."""
    pos = bounded_broadcast(positions.select(*PARTITION_KEY, "next_offset"))
    again = (
        log.select(*PARTITION_KEY, "offset", "batch_id")
        .join(pos, PARTITION_KEY)
        .where(F.col("offset") >= F.col("next_offset"))
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count(F.lit(1)).alias("replay_rows"),
            F.count_distinct("offset").alias("replay_records"),
            F.min("batch_id").alias("from_batch_id"),
        )
    )
    return positions.join(again, PARTITION_KEY, "left").select(
        F.lit(group_id).alias("group_id"),
        *PARTITION_KEY,
        "next_offset",
        F.coalesce("replay_rows", F.lit(0)).cast("bigint").alias("replay_rows"),
        F.coalesce("replay_records", F.lit(0)).cast("bigint").alias("replay_records"),
        "from_batch_id",
    )
