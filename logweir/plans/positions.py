"""Offset and consumer-position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators import offsets as off
from logweir.operators.run_log import safe_through_slot, succeeded_slots
from logweir.session import cut_lineage, new_run_dir
from logweir.sinks import storage
from logweir.sinks.archive import CompactArchive
from logweir.sources import tables

SAMPLE_GROUP = "pv-counter"
SAMPLE_TOPIC = "web.access"
DEFAULT_COMMIT_EVERY = 6


def latest_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return off.latest_offsets(tables.log_records(spark, data_dir))


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a folder of its own and returns what was saved."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return storage.read_parquet(df.sparkSession, path, df.schema)


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offsets that each slot covers in each partition, saved for later commits."""
    return _saved(off.batch_offset_ranges(tables.log_records(spark, data_dir)), "ranges")


def current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return off.current_positions(tables.offset_commits(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return off.consumer_lag(tables.offset_commits(spark, data_dir), tables.log_records(spark, data_dir))


def group_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return off.group_lag_summary(tables.offset_commits(spark, data_dir), tables.log_records(spark, data_dir))


def expired_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return off.expired_positions(tables.offset_commits(spark, data_dir), tables.log_records(spark, data_dir))


def positions_past_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return off.positions_past_end(tables.offset_commits(spark, data_dir), tables.log_records(spark, data_dir))


def unpositioned_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return off.unpositioned_partitions(
        tables.job_settings(spark, data_dir),
        tables.offset_commits(spark, data_dir),
        tables.topic_partitions(spark, data_dir),
    )


def bootstrap_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each group starts in topics it never consumed, saved so that a restart starts there too."""
    start = off.bootstrap_offsets(
        tables.job_settings(spark, data_dir),
        tables.offset_commits(spark, data_dir),
        tables.log_records(spark, data_dir),
    )
    return _saved(start, "start_positions")


def read_from_offsets(spark: SparkSession, data_dir: str, group_id: str = SAMPLE_GROUP, topic: str = SAMPLE_TOPIC,
                      archive: str | None = None) -> DataFrame:
    """A group's topic from its stored positions onward.

    With the folder of a compact ``archive`` (see ``retention.compact_archive``) only
    files that can hold such records are opened.
    """
    positions = off.group_positions(tables.offset_commits(spark, data_dir), group_id, topic)
    if archive:
        rows = CompactArchive(archive).read_from(positions, topic)
    else:
        rows = off.read_from_positions(tables.log_records(spark, data_dir).where(F.col("topic") == topic), positions)
    return rows.select("topic", "partition", "offset", "batch_id", "value")


def position_history(spark: SparkSession, data_dir: str, group_id: str = SAMPLE_GROUP,
                     topic: str = SAMPLE_TOPIC, commit_every: int = DEFAULT_COMMIT_EVERY) -> DataFrame:
    """Every position the commit cadence publishes over the whole topic.

    The per-slot ranges (one row per slot and partition) are read several
    times by the cadence, so they are checkpointed once instead of scanning
    the topic again for each use.
    """
    log = tables.log_records(spark, data_dir).where(F.col("topic") == topic)
    ranges = cut_lineage(off.batch_offset_ranges(log))
    return off.position_history(ranges, commit_every, group_id)


def commit_offsets(spark: SparkSession, data_dir: str, group_id: str = SAMPLE_GROUP,
                   topic: str = SAMPLE_TOPIC, commit_every: int = DEFAULT_COMMIT_EVERY) -> DataFrame:
    """The positions published last under the commit cadence."""
    log = tables.log_records(spark, data_dir).where(F.col("topic") == topic)
    return off.last_positions(cut_lineage(off.batch_offset_ranges(log)), commit_every, group_id)


def replay_after_restart(spark: SparkSession, data_dir: str, group_id: str = SAMPLE_GROUP,
                         topic: str = SAMPLE_TOPIC) -> DataFrame:
    positions = off.group_positions(tables.offset_commits(spark, data_dir), group_id, topic)
    log = tables.log_records(spark, data_dir).where(F.col("topic") == topic)
    return off.replay_after_restart(positions, log, group_id)


def committed_positions_by_attempts(spark: SparkSession, data_dir: str, app_name: str = SAMPLE_GROUP,
                                    topic: str = SAMPLE_TOPIC) -> DataFrame:
    """Positions that never pass a slot whose processing has not succeeded."""
    log = tables.log_records(spark, data_dir).where(F.col("topic") == topic)
    ranges = cut_lineage(off.batch_offset_ranges(log))  # read for the slot list and the positions
    through = safe_through_slot(
        ranges.select("batch_id").distinct(), succeeded_slots(tables.batch_attempts(spark, data_dir), app_name)
    )
    if through is None:
        return ranges.where(F.lit(False)).select(
            "topic", "partition", F.col("until_offset").alias("next_offset"), F.col("batch_id").alias("through_batch_id")
        )
    return (
        ranges.where(F.col("batch_id") <= F.lit(through))
        .groupBy("topic", "partition")
        .agg(F.max("until_offset").alias("next_offset"))
        .withColumn("through_batch_id", F.lit(through).cast("bigint"))
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the
# reports above return; tests compare the Spark results with them.

# A group's usable current position per partition, shared by several reports.
_CURRENT_POSITIONS_CTE = r"""
latest_commit AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY znode_version DESC) AS rn
  FROM offset_commits
), pos AS (
  SELECT group_id, topic, "partition", next_offset AS raw_text, committed_at, znode_version,
         CASE WHEN regexp_full_match(regexp_replace(next_offset, '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(next_offset, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pos
  FROM latest_commit WHERE rn = 1
)"""

# Half-open ranges of web.access per slot and partition, numbered slots and commits every 6th slot.
_COMMIT_CADENCE_CTE = r"""
r AS (
  SELECT batch_id, "partition", max("offset") + 1 AS until_offset
  FROM log_records WHERE topic = 'web.access' GROUP BY batch_id, "partition"
), s AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) - 1 AS k FROM (SELECT DISTINCT batch_id FROM r)
), c AS (
  SELECT batch_id AS commit_batch_id, (k + 1) // 6 - 1 AS commit_no FROM s WHERE (k + 1) % 6 = 0
), h AS (
  SELECT c.commit_no, c.commit_batch_id, r."partition", max(r.until_offset) AS next_offset
  FROM c JOIN r ON r.batch_id <= c.commit_batch_id
  GROUP BY c.commit_no, c.commit_batch_id, r."partition"
)"""

LATEST_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS end_offset, count(DISTINCT "offset") AS n_records
FROM log_records GROUP BY topic, "partition"
"""

BATCH_OFFSET_RANGES_SQL = """
SELECT batch_id, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS n_records
FROM log_records GROUP BY batch_id, topic, "partition"
"""

CURRENT_POSITIONS_SQL = "WITH" + _CURRENT_POSITIONS_CTE + """
SELECT group_id, topic, "partition", raw_text, pos AS next_offset, pos IS NOT NULL AS valid,
       CAST(committed_at AS TIMESTAMP) AS committed_at, znode_version
FROM pos
"""

CONSUMER_LAG_SQL = "WITH" + _CURRENT_POSITIONS_CTE + """, b AS (
  SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM log_records GROUP BY topic, "partition"
), o AS (
  SELECT DISTINCT topic, "partition", "offset" FROM log_records
), lag AS (
  SELECT p.group_id, p.topic, p."partition", count(o."offset") AS n
  FROM pos p LEFT JOIN o ON o.topic = p.topic AND o."partition" = p."partition" AND o."offset" >= p.pos
  WHERE p.pos IS NOT NULL GROUP BY p.group_id, p.topic, p."partition"
)
SELECT p.group_id, p.topic, p."partition", p.pos AS next_offset, b.hi AS end_offset, lag.n AS lag_records,
       CASE WHEN b.hi IS NULL THEN 'no_records' WHEN p.pos < b.lo THEN 'behind_start'
            WHEN p.pos > b.hi THEN 'past_end' ELSE 'ok' END AS position_state
FROM pos p LEFT JOIN b ON b.topic = p.topic AND b."partition" = p."partition"
JOIN lag ON lag.group_id = p.group_id AND lag.topic = p.topic AND lag."partition" = p."partition"
WHERE p.pos IS NOT NULL
"""

GROUP_LAG_SUMMARY_SQL = """
WITH lag AS (""" + CONSUMER_LAG_SQL + """), inv AS (""" + CURRENT_POSITIONS_SQL + """)
SELECT i.group_id, i.topic, count(l.next_offset) AS positions, coalesce(sum(l.lag_records), 0) AS total_lag,
       max(l.lag_records) AS max_lag, count(*) FILTER (WHERE l.position_state <> 'ok') AS n_not_ok,
       (SELECT count(*) FROM inv i2 WHERE i2.group_id = i.group_id AND i2.topic = i.topic AND NOT i2.valid) AS n_invalid
FROM (SELECT DISTINCT group_id, topic FROM offset_commits) i
LEFT JOIN lag l ON l.group_id = i.group_id AND l.topic = i.topic
GROUP BY i.group_id, i.topic
"""

EXPIRED_POSITIONS_SQL = "WITH" + _CURRENT_POSITIONS_CTE + """
SELECT p.group_id, p.topic, p."partition", p.pos AS next_offset, b.lo AS first_offset, b.lo - p.pos AS skipped
FROM pos p JOIN (SELECT topic, "partition", min("offset") AS lo FROM log_records GROUP BY topic, "partition") b
  ON b.topic = p.topic AND b."partition" = p."partition"
WHERE p.pos IS NOT NULL AND p.pos < b.lo
"""

POSITIONS_PAST_END_SQL = "WITH" + _CURRENT_POSITIONS_CTE + """
SELECT p.group_id, p.topic, p."partition", p.pos AS next_offset, b.hi AS end_offset, p.pos - b.hi AS overshoot
FROM pos p JOIN (SELECT topic, "partition", max("offset") + 1 AS hi FROM log_records GROUP BY topic, "partition") b
  ON b.topic = p.topic AND b."partition" = p."partition"
WHERE p.pos IS NOT NULL AND p.pos > b.hi
"""

# Direct-mode subscriptions: topic lists split on commas, trimmed, empty items dropped.
_SUBSCRIPTIONS_CTE = r"""
subs AS (
  SELECT DISTINCT group_id, regexp_replace(t, '^\s+|\s+$', '', 'g') AS topic
  FROM job_settings, unnest(string_split(topics, ',')) AS u(t)
  WHERE mode = 'direct' AND regexp_replace(t, '^\s+|\s+$', '', 'g') <> ''
)"""

UNPOSITIONED_PARTITIONS_SQL = "WITH" + _CURRENT_POSITIONS_CTE + "," + _SUBSCRIPTIONS_CTE + """
SELECT s.group_id, tp.topic, tp."partition",
       CASE WHEN EXISTS (SELECT 1 FROM offset_commits c WHERE c.group_id = s.group_id AND c.topic = s.topic)
            THEN 'beginning' ELSE 'end' END AS start_from
FROM subs s JOIN (SELECT DISTINCT topic, "partition" FROM topic_partitions) tp ON tp.topic = s.topic
WHERE NOT EXISTS (SELECT 1 FROM pos p WHERE p.group_id = s.group_id AND p.topic = tp.topic
                  AND p."partition" = tp."partition" AND p.pos IS NOT NULL)
"""

BOOTSTRAP_OFFSETS_SQL = "WITH" + _CURRENT_POSITIONS_CTE + "," + _SUBSCRIPTIONS_CTE + """
SELECT p.group_id, p.topic, p."partition", p.pos AS next_offset, false AS bootstrapped
FROM pos p JOIN subs s ON s.group_id = p.group_id AND s.topic = p.topic
WHERE p.pos IS NOT NULL
UNION ALL
SELECT s.group_id, l.topic, l."partition", max(l."offset") + 1 AS next_offset, true AS bootstrapped
FROM subs s JOIN log_records l ON l.topic = s.topic
WHERE NOT EXISTS (SELECT 1 FROM offset_commits c WHERE c.group_id = s.group_id AND c.topic = s.topic)
GROUP BY s.group_id, l.topic, l."partition"
"""

READ_FROM_OFFSETS_SQL = "WITH" + _CURRENT_POSITIONS_CTE + """
SELECT l.topic, l."partition", l."offset", l.batch_id, l.value
FROM log_records l
LEFT JOIN (SELECT topic, "partition", pos FROM pos WHERE group_id = 'pv-counter' AND pos IS NOT NULL) p
  ON p.topic = l.topic AND p."partition" = l."partition"
WHERE l.topic = 'web.access' AND l."offset" >= coalesce(p.pos, 0)
"""

POSITION_HISTORY_SQL = "WITH" + _COMMIT_CADENCE_CTE + """
SELECT 'pv-counter' AS group_id, 'web.access' AS topic, "partition", commit_no, commit_batch_id, next_offset FROM h
"""

COMMIT_OFFSETS_SQL = "WITH" + _COMMIT_CADENCE_CTE + """
SELECT 'pv-counter' AS group_id, 'web.access' AS topic, "partition",
       arg_max(next_offset, commit_no) AS next_offset, max(commit_batch_id) AS commit_batch_id
FROM h GROUP BY "partition"
"""

REPLAY_AFTER_RESTART_SQL = "WITH" + _CURRENT_POSITIONS_CTE + """
SELECT p.group_id, p.topic, p."partition", p.pos AS next_offset, count(l."offset") AS replay_rows,
       count(DISTINCT l."offset") AS replay_records, min(l.batch_id) AS from_batch_id
FROM pos p LEFT JOIN log_records l ON l.topic = p.topic AND l."partition" = p."partition" AND l."offset" >= p.pos
WHERE p.group_id = 'pv-counter' AND p.topic = 'web.access' AND p.pos IS NOT NULL
GROUP BY p.group_id, p.topic, p."partition", p.pos
"""

COMMITTED_POSITIONS_BY_ATTEMPTS_SQL = """
WITH r AS (
  SELECT batch_id, "partition", max("offset") + 1 AS until_offset
  FROM log_records WHERE topic = 'web.access' GROUP BY batch_id, "partition"
), slots AS (
  SELECT DISTINCT batch_id FROM r
), ok AS (
  SELECT DISTINCT batch_id FROM batch_attempts WHERE app_name = 'pv-counter' AND outcome = 'succeeded'
), bad AS (
  SELECT min(batch_id) AS b FROM slots WHERE batch_id NOT IN (SELECT batch_id FROM ok)
), thr AS (
  SELECT max(batch_id) AS t FROM slots WHERE batch_id < coalesce((SELECT b FROM bad), 9223372036854775807)
)
SELECT 'web.access' AS topic, r."partition", max(r.until_offset) AS next_offset, (SELECT t FROM thr) AS through_batch_id
FROM r WHERE r.batch_id <= (SELECT t FROM thr)
GROUP BY r."partition"
"""
