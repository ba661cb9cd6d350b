"""Reports on the archived log, broker metadata and the run log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import log_health as lh
from logweir.operators import run_log as rl
from logweir.operators.settings import resolve_job_settings as resolve_settings
from logweir.session import new_run_dir
from logweir.sinks import storage
from logweir.sinks.tables import write_partitioned
from logweir.sources import tables


def empty_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lh.empty_partitions(tables.topic_partitions(spark, data_dir), tables.log_records(spark, data_dir))


def under_replicated_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lh.under_replicated(tables.topic_partitions(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return lh.offset_gaps(tables.log_records(spark, data_dir))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return lh.redelivered_records(tables.log_records(spark, data_dir))


def dedupe_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes the exactly-once view of the log, partitioned by topic, and reads it back."""
    out = output or os.path.join(new_run_dir(spark, "dedupe_log"), "log_once")
    write_partitioned(lh.dedupe_log(tables.log_records(spark, data_dir)), out, ["topic"])
    return storage.read_parquet(spark, out, tables.LOG_RECORDS_SCHEMA).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type", "batch_id"
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return lh.late_records(tables.log_records(spark, data_dir))


def invalid_log_records(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantines failing deliveries in a table partitioned by check, and reads it back.

    The rows that pass are available as :func:`valid_log_records`.
    """
    out = output or os.path.join(new_run_dir(spark, "invalid_log_records"), "quarantine")
    bad = lh.invalid_log_records(tables.log_records(spark, data_dir), tables.topic_partitions(spark, data_dir))
    write_partitioned(bad, out, ["check_failed"])
    return storage.read_parquet(spark, out, bad.schema).select("topic", "partition", "offset", "batch_id", "check_failed")


def valid_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deliveries that pass every check of ``invalid_log_records``, unchanged:
    the clean input for jobs that should not see unknown partitions, missing
    producer times or broken envelopes."""
    return lh.valid_log_records(tables.log_records(spark, data_dir), tables.topic_partitions(spark, data_dir))


def partition_offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return lh.partition_offset_bounds(tables.topic_partitions(spark, data_dir), tables.log_records(spark, data_dir))


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lh.key_skew_report(tables.log_records(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return lh.partition_skew(tables.log_records(spark, data_dir))


def batch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return lh.batch_volume(tables.log_records(spark, data_dir))


def batch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.batch_retry_report(tables.batch_attempts(spark, data_dir))


def backlog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.backlog_batches(tables.batch_attempts(spark, data_dir), tables.job_settings(spark, data_dir))


def restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.restart_points(tables.batch_attempts(spark, data_dir))


def resolve_job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_settings(tables.job_settings(spark, data_dir), tables.topic_partitions(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# reports above return; tests compare the Spark results with them.

EMPTY_PARTITIONS_SQL = """
SELECT tp.topic, tp."partition", tp.leader FROM topic_partitions tp
WHERE NOT EXISTS (SELECT 1 FROM log_records l WHERE l.topic = tp.topic AND l."partition" = tp."partition")
"""

UNDER_REPLICATED_PARTITIONS_SQL = """
SELECT topic, "partition", leader IS NULL AS leaderless,
       CAST(len(list_distinct(replicas)) AS INTEGER) AS n_replicas, CAST(len(list_distinct(isr)) AS INTEGER) AS n_isr
FROM topic_partitions
WHERE leader IS NULL OR len(list_distinct(isr)) < len(list_distinct(replicas))
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id, min(batch_id) = max(batch_id) AS same_batch
FROM log_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

DEDUPE_LOG_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", timestamp_type,
       batch_id
FROM log_records ORDER BY topic, "partition", "offset", batch_id
"""

LATE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", batch_id, "timestamp", timestamp_type FROM log_records),
s AS (SELECT *, (1709510400000000 + batch_id * 10000000 - epoch_us("timestamp")) / 1e6 AS lag_s FROM d)
SELECT topic, "partition", "offset", batch_id, CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       CASE WHEN timestamp_type = -1 THEN NULL ELSE lag_s END AS lateness_s,
       CASE WHEN timestamp_type = -1 THEN 'missing' ELSE 'late' END AS state
FROM s WHERE timestamp_type = -1 OR lag_s > 60
"""

PARTITION_OFFSET_BOUNDS_SQL = """
SELECT tp.topic, tp."partition", min(l."offset") AS first_offset, max(l."offset") + 1 AS end_offset,
       count(DISTINCT l."offset") AS n_records, count(l."offset") AS n_deliveries,
       CAST(min(CASE WHEN l.timestamp_type <> -1 THEN l."timestamp" END) AS TIMESTAMP) AS first_ts,
       CAST(max(CASE WHEN l.timestamp_type <> -1 THEN l."timestamp" END) AS TIMESTAMP) AS last_ts
FROM topic_partitions tp LEFT JOIN log_records l ON l.topic = tp.topic AND l."partition" = tp."partition"
GROUP BY tp.topic, tp."partition"
"""

KEY_SKEW_REPORT_SQL = """
WITH k AS (SELECT topic, key, count(*) AS n, count(DISTINCT "partition") AS np FROM log_records GROUP BY topic, key),
t AS (SELECT topic, count(*) AS total FROM log_records GROUP BY topic)
SELECT k.topic, decode(k.key) AS key_text, k.n AS n_records, CAST(k.n AS DOUBLE) / t.total AS share,
       k.np AS n_partitions
FROM k JOIN t ON t.topic = k.topic
"""

PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, "partition", count(*) AS r FROM log_records GROUP BY topic, "partition")
SELECT topic, count(*) AS n_partitions, max(r) AS max_rows, min(r) AS min_rows,
       CAST(sum(r) AS DOUBLE) / count(*) AS mean_rows, max(r) / (CAST(sum(r) AS DOUBLE) / count(*)) AS skew,
       first("partition" ORDER BY r DESC, "partition" ASC) AS hot_partition
FROM p GROUP BY topic
"""

BATCH_VOLUME_SQL = """
WITH v AS (
  SELECT batch_id, topic, count(*) AS n_rows, sum(coalesce(octet_length(value), 0)) AS payload_bytes,
         coalesce(max(octet_length(value)), 0) AS max_value_bytes
  FROM log_records GROUP BY batch_id, topic
), r AS (
  SELECT batch_id, topic, count(*) AS n_records
  FROM (SELECT DISTINCT batch_id, topic, "partition", "offset" FROM log_records) GROUP BY batch_id, topic
)
SELECT v.batch_id, v.topic, v.n_rows, r.n_records, v.payload_bytes, v.max_value_bytes
FROM v JOIN r ON r.batch_id = v.batch_id AND r.topic = v.topic
"""

BATCH_RETRY_REPORT_SQL = """
WITH a AS (SELECT DISTINCT * FROM batch_attempts)
SELECT app_name, batch_id, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'failed') AS failures,
       count(*) FILTER (WHERE outcome IS NULL) AS deaths, count(DISTINCT run_id) AS runs,
       first(outcome ORDER BY run_id DESC, attempt DESC) AS final_outcome
FROM a GROUP BY app_name, batch_id HAVING count(*) > 1
"""

BACKLOG_BATCHES_SQL = """
WITH a AS (SELECT DISTINCT * FROM batch_attempts WHERE finished_at IS NOT NULL),
d AS (SELECT a.*, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s,
             (epoch_us(started_at) - (1709510400000000 + 10000000 * batch_id)) / 1e6 AS delay_s FROM a)
SELECT d.app_name, d.run_id, d.batch_id, d.attempt, d.duration_s, d.delay_s, s.batch_seconds
FROM d JOIN job_settings s ON s.app_name = d.app_name
WHERE d.duration_s > s.batch_seconds
"""

RESTART_POINTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM batch_attempts),
r AS (SELECT app_name, run_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
             CAST(min(started_at) AS TIMESTAMP) AS started_at, bool_or(finished_at IS NULL) AS died
      FROM a GROUP BY app_name, run_id)
SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.app_name = r.app_name AND a.run_id = r.run_id - 1
                              AND a.batch_id = r.first_batch_id) THEN r.first_batch_id END AS replayed_batch_id
FROM r
"""

RESOLVE_JOB_SETTINGS_SQL = r"""
WITH known AS (SELECT list(DISTINCT topic) AS names FROM topic_partitions),
items AS (
  SELECT *, list_transform(string_split(topics, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS raw_items
  FROM job_settings
), listed AS (
  SELECT *, list_filter(raw_items, lambda x, i: x <> '' AND list_position(raw_items, x) = i) AS topic_list FROM items
)
SELECT app_name, group_id, topic_list AS topics,
       list_filter(topic_list, lambda x: NOT list_contains(known.names, x)) AS unknown_topics,
       batch_seconds,
       CAST(CASE WHEN commit_every IS NULL THEN 6 WHEN commit_every <= 1 THEN 1 ELSE commit_every END AS INTEGER)
         AS commit_every,
       coalesce(upper(charset), 'UTF-8') AS charset, decoder, processor, mode,
       coalesce(len(topic_list) > 0 AND len(list_filter(topic_list, lambda x: NOT list_contains(known.names, x))) = 0
         AND decoder IN ('body', 'event', 'raw') AND processor IN ('count_to_cells', 'delimited_to_jdbc', 'echo')
         AND mode IN ('direct', 'receiver') AND batch_seconds > 0, false) AS valid
FROM listed, known
"""
