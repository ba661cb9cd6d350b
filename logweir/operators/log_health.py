"""Checks and reports over the archived record log and broker metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.envelope import decode_body
from logweir.functions.slots import DEFAULT_CLOCK, SlotClock, seconds_between
from logweir.operators.decoding import RAW_TOPICS
from logweir.operators.joins import bounded_broadcast, spread_for_python

PARTITION_KEY = ["topic", "partition"]
RECORD_KEY = ["topic", "partition", "offset"]

# Width of the offset ranges used to order a partition's offsets in bounded pieces.
GAP_BUCKET_WIDTH = 1 << 16


def partitions_with_records(log: DataFrame) -> DataFrame:
    return log.select(*PARTITION_KEY).distinct()


def empty_partitions(partitions: DataFrame, log: DataFrame) -> DataFrame:
    """Broker-known partitions with no archived record."""
    return partitions.join(partitions_with_records(log), PARTITION_KEY, "left_anti").select(
        *PARTITION_KEY, "leader"
    )


def under_replicated(partitions: DataFrame) -> DataFrame:
    """Partitions without a leader or with fewer in-sync than assigned replicas."""
    n_rep = F.size(F.array_distinct("replicas"))
    n_isr = F.size(F.array_distinct("isr"))
    return partitions.where(F.col("leader").isNull() | (n_isr < n_rep)).select(
        *PARTITION_KEY,
        F.col("leader").isNull().alias("leaderless"),
        n_rep.cast("int").alias("n_replicas"),
        n_isr.cast("int").alias("n_isr"),
    )


def offset_gaps(log: DataFrame, bucket_width: int = GAP_BUCKET_WIDTH) -> DataFrame:
    """Holes between consecutive distinct offsets of each partition.

    A partition may hold a large share of the log, so its offsets are never
    sorted in one task. They are cut into fixed-width offset ranges: a range
    holds at most ``bucket_width`` distinct offsets, and gaps inside it come
    from a window over that range alone. Gaps that cross ranges join each
    range's last offset to the first offset of the next non-empty range, found
    with a window over the per-range summary, which is ``bucket_width`` times
    smaller than the log.
    """
    offsets = log.select(*PARTITION_KEY, "offset").distinct().withColumn(
        "bucket", F.floor(F.col("offset") / F.lit(bucket_width)).cast("bigint")
    )
    inner_w = Window.partitionBy(*PARTITION_KEY, "bucket").orderBy("offset")
    inner = offsets.select(
        *PARTITION_KEY,
        (F.col("offset") + 1).alias("gap_start"),
        F.lead("offset").over(inner_w).alias("gap_end"),
    ).where(F.col("gap_end").isNotNull())
    summary = offsets.groupBy(*PARTITION_KEY, "bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    outer_w = Window.partitionBy(*PARTITION_KEY).orderBy("bucket")
    outer = summary.select(
        *PARTITION_KEY,
        (F.col("hi") + 1).alias("gap_start"),
        F.lead("lo").over(outer_w).alias("gap_end"),
    ).where(F.col("gap_end").isNotNull())
    return (
        inner.unionByName(outer)
        .where(F.col("gap_end") > F.col("gap_start"))
        .select(*PARTITION_KEY, "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start")).alias("missing"))
    )


def redelivered_records(log: DataFrame) -> DataFrame:
    """Records delivered more than once, and whether repeats share one slot."""
    return (
        log.groupBy(*RECORD_KEY)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .where(F.col("deliveries") > 1)
        .withColumn("same_batch", F.col("first_batch_id") == F.col("last_batch_id"))
    )


def dedupe_log(log: DataFrame) -> DataFrame:
    """Each record once, as first delivered.

    The earliest delivery is picked per record key with a struct minimum led by
    the slot, so the result does not depend on which copy a task sees first.
    """
    first = log.groupBy(*RECORD_KEY).agg(
        F.min(F.struct("batch_id", "key", "value", "timestamp", "timestamp_type")).alias("_d")
    )
    return first.select(
        F.col("_d.key").alias("key"),
        F.col("_d.value").alias("value"),
        *RECORD_KEY,
        F.col("_d.timestamp").alias("timestamp"),
        F.col("_d.timestamp_type").alias("timestamp_type"),
        F.col("_d.batch_id").alias("batch_id"),
    )


def late_records(log: DataFrame, allowed_lag_s: float = 60.0, clock: SlotClock = DEFAULT_CLOCK) -> DataFrame:
    """Deliveries whose producer time is missing or far behind their slot's start."""
    rows = log.select(*RECORD_KEY, "batch_id", "timestamp", "timestamp_type").distinct()
    lateness = seconds_between(clock.start(F.col("batch_id")), F.col("timestamp"))
    missing = F.col("timestamp_type") == -1
    return (
        rows.select(
            *RECORD_KEY,
            "batch_id",
            "timestamp",
            F.when(~missing, lateness).alias("lateness_s"),
            F.when(missing, F.lit("missing")).when(lateness > allowed_lag_s, F.lit("late")).alias("state"),
        )
        .where(F.col("state").isNotNull())
    )


def with_checks(log: DataFrame, partitions: DataFrame, raw_topics=RAW_TOPICS) -> DataFrame:
    """Adds ``check_failed``: the first check a delivery fails, null when it passes.

    Checks in order: partition unknown to the broker, null value, empty value,
    missing producer time, payload that is not an envelope (raw topics exempt).
    The envelope parse only sees rows that passed the earlier checks.
    """
    known = bounded_broadcast(partitions.select(*PARTITION_KEY).distinct().withColumn("_known", F.lit(True)))
    checked = spread_for_python(log.join(known, PARTITION_KEY, "left"))
    early = (
        F.when(F.col("_known").isNull(), F.lit("unknown_partition"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.octet_length("value") == 0, F.lit("empty_value"))
        .when(F.col("timestamp_type") == -1, F.lit("no_timestamp"))
    )
    needs_parse = early.isNull() & ~F.col("topic").isin(list(raw_topics))
    envelope = decode_body(F.when(needs_parse, F.col("value")))
    check = F.coalesce(early, F.when(needs_parse & envelope.getField("error").isNotNull(), F.lit("bad_envelope")))
    return checked.select(*log.columns, check.alias("check_failed"))


def invalid_log_records(log: DataFrame, partitions: DataFrame, raw_topics=RAW_TOPICS) -> DataFrame:
    """Each delivery failing a check, with the first check it fails."""
    checked = with_checks(log, partitions, raw_topics)
    return checked.where(F.col("check_failed").isNotNull()).select(*RECORD_KEY, "batch_id", "check_failed")


def valid_log_records(log: DataFrame, partitions: DataFrame, raw_topics=RAW_TOPICS) -> DataFrame:
    """The deliveries that pass every check, columns unchanged."""
    checked = with_checks(log, partitions, raw_topics)
    return checked.where(F.col("check_failed").isNull()).select(*log.columns)


def partition_offset_bounds(partitions: DataFrame, log: DataFrame) -> DataFrame:
    """Offsets, records, deliveries and producer-time range of every known partition."""
    has_time = F.col("timestamp_type") != -1
    stats = log.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct("offset").alias("n_records"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min(F.when(has_time, F.col("timestamp"))).alias("first_ts"),
        F.max(F.when(has_time, F.col("timestamp"))).alias("last_ts"),
    )
    return partitions.select(*PARTITION_KEY).join(stats, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        "first_offset",
        "end_offset",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_deliveries", F.lit(0)).cast("bigint").alias("n_deliveries"),
        "first_ts",
        "last_ts",
    )


def key_skew_report(log: DataFrame) -> DataFrame:
    """How record keys spread over each topic; the null key is its own group.

    Per-key counts come from partial aggregation; the per-topic totals are a
    table with one row per topic, joined back by topic (adaptive execution
    broadcasts it after measuring it).
    """
    per_key = log.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("partition").alias("n_partitions"),
    )
    totals = log.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    return per_key.join(totals, "topic").select(
        "topic",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        "n_records",
        (F.col("n_records") / F.col("_total")).cast("double").alias("share"),
        "n_partitions",
    )


def partition_skew(log: DataFrame) -> DataFrame:
    """How unevenly each topic's rows spread over its partitions."""
    per_partition = log.groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return per_partition.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_partitions"),
        F.max("rows").alias("max_rows"),
        F.min("rows").alias("min_rows"),
        (F.sum("rows") / F.count(F.lit(1))).cast("double").alias("mean_rows"),
        F.max(F.struct("rows", (-F.col("partition")).alias("neg"))).alias("_hot"),
    ).select(
        "topic",
        "n_partitions",
        "max_rows",
        "min_rows",
        "mean_rows",
        (F.col("max_rows") / F.col("mean_rows")).alias("skew"),
        (-F.col("_hot.neg")).cast("int").alias("hot_partition"),
    )


def batch_volume(log: DataFrame) -> DataFrame:
    """Rows, distinct records and payload bytes per slot and topic."""
    size = F.coalesce(F.octet_length("value"), F.lit(0))
    return log.groupBy("batch_id", "topic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("partition", "offset").alias("n_records"),
        F.sum(size).cast("bigint").alias("payload_bytes"),
        F.coalesce(F.max(size), F.lit(0)).cast("bigint").alias("max_value_bytes"),
    )
