"""Operational monitoring of the log bus: bad payloads, arrival rates, stale consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.slots import DEFAULT_CLOCK, seconds_between
from logweir.operators import decoding as dec
from logweir.operators import offsets as off
from logweir.sources import tables

HOUR_MS = 3_600_000


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed envelope records per topic, reason and arrival hour.

    A producer that starts sending bad payloads shows up as a new reason or a
    jump in one hour. Records are counted once however often delivered, at
    their first arrival slot; bytes are the payload sizes (0 for null values).
    """
    log = dec.for_topics(tables.log_records(spark, data_dir), dec.ENVELOPE_TOPICS)
    sized = dec.with_body(log).withColumn("n_bytes", F.coalesce(F.octet_length("value"), F.lit(0)))
    bad = dec.first_deliveries(sized, "n_bytes", "envelope_error").where(F.col("envelope_error").isNotNull())
    slot_ms = DEFAULT_CLOCK.start_ms(F.col("batch_id"))
    hour = F.timestamp_millis(F.floor(slot_ms / F.lit(HOUR_MS)) * F.lit(HOUR_MS))
    return bad.groupBy("topic", hour.alias("hour_start"), F.col("envelope_error").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("n_bytes").cast("bigint").alias("payload_bytes"),
    )


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and payload bytes per topic and minute of arrival, with rows per second.

    Sizes triggers and rate limits: a minute's rows divided by 60 is the rate a
    consumer must sustain to keep up.
    """
    log = tables.log_records(spark, data_dir)
    minute = F.timestamp_millis(F.floor(DEFAULT_CLOCK.start_ms(F.col("batch_id")) / F.lit(60_000)) * F.lit(60_000))
    per_minute = log.groupBy("topic", minute.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("payload_bytes"),
    )
    return per_minute.withColumn("rows_per_sec", (F.col("n_rows") / F.lit(60.0)).cast("double"))


def commit_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long ago each group last stored a position, measured at the archive's end.

    The archive ends where its last slot ends; a position stored long before
    that, on a partition still receiving records, belongs to a consumer that
    stopped committing. ``valid`` says whether the stored text is usable.
    """
    log = tables.log_records(spark, data_dir)
    end_slot = log.agg(F.max("batch_id")).first()[0]  # one scalar: the archive's last slot
    archive_end = DEFAULT_CLOCK.start(F.lit(end_slot + 1 if end_slot is not None else 0))
    current = off.current_positions(tables.offset_commits(spark, data_dir))
    return current.select(
        "group_id",
        "topic",
        "partition",
        "committed_at",
        "znode_version",
        "valid",
        seconds_between(archive_end, F.col("committed_at")).alias("staleness_s"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the reports
# above that need no payload decoding.

INGEST_RATE_SQL = """
SELECT topic,
       make_timestamp(((1709510400000 + 10000 * batch_id) // 60000) * 60000 * 1000) AS minute_start,
       count(*) AS n_rows, sum(coalesce(octet_length(value), 0)) AS payload_bytes, count(*) / 60.0 AS rows_per_sec
FROM log_records GROUP BY topic, minute_start
"""

COMMIT_STALENESS_SQL = r"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY znode_version DESC) AS rn
  FROM offset_commits
), archive AS (
  SELECT 1709510400000000 + 10000000 * (max(batch_id) + 1) AS end_us FROM log_records
)
SELECT group_id, topic, "partition", CAST(committed_at AS TIMESTAMP) AS committed_at, znode_version,
       coalesce(regexp_full_match(regexp_replace(next_offset, '^\s+|\s+$', '', 'g'), '[0-9]+')
                AND TRY_CAST(regexp_replace(next_offset, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL, false) AS valid,
       (archive.end_us - epoch_us(committed_at)) / 1e6 AS staleness_s
FROM latest, archive WHERE rn = 1
"""
