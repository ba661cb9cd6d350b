"""Care of the archive: moving groups back in time, removing what every group has read, merging small files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators import offsets as off
from logweir.operators.joins import bounded_broadcast
from logweir.session import cut_lineage, new_run_dir
from logweir.sinks.archive import CompactArchive
from logweir.sinks.tables import write_partitioned
from logweir.sources import tables

PARTITION_KEY = off.PARTITION_KEY


def rewind_group_to_time(spark: SparkSession, data_dir: str, group_id: str = "pv-counter", topic: str = "web.access",
                         moment: str = "2024-03-04T05:00:00Z", output: str | None = None) -> DataFrame:
    """Sets a group back to the first record produced at or after ``moment``, in each partition of ``topic``.

    The new positions are a further version beside the earlier ones, written
    together with them to ``output``, a table of stored positions for the
    group's next start. The report shows old and new positions and how many
    records the group will read.
    """
    log = tables.log_records(spark, data_dir).where(F.col("topic") == topic)
    commits = tables.offset_commits(spark, data_dir)
    since = (F.col("timestamp") >= F.lit(moment).cast("timestamp")) & (F.col("timestamp_type") != -1)
    found = log.groupBy("partition").agg(
        F.coalesce(F.min(F.when(since, F.col("offset"))), F.max("offset") + 1).alias("next_offset")
    )
    current = off.current_positions(commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    old = current.select("partition", F.col("next_offset").alias("old_offset"), F.col("znode_version").alias("version"))
    partitions = tables.topic_partitions(spark, data_dir).where(F.col("topic") == topic).select("partition").distinct()
    moved = cut_lineage(partitions.join(found, "partition", "left").join(old, "partition", "left").select(
        F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", "old_offset",
        F.coalesce("next_offset", F.lit(0)).alias("next_offset"),
        F.coalesce(F.col("version") + 1, F.lit(0)).alias("znode_version"),
    ))
    stored = moved.withColumn("next_offset", F.col("next_offset").cast("string")).withColumn(
        "committed_at", F.current_timestamp()
    )
    output = output or os.path.join(new_run_dir(spark, "rewound"), "offset_commits.parquet")
    commits.unionByName(stored.select(*commits.columns)).write.parquet(output)
    ahead = log.select("partition", "offset").join(bounded_broadcast(moved.select("partition", "next_offset")), "partition")
    n_records = ahead.where("offset >= next_offset").groupBy("partition").agg(F.count_distinct("offset").alias("n_records"))
    return moved.join(n_records, "partition", "left").select(
        *off.POSITION_KEY, "old_offset", "next_offset", "znode_version", F.coalesce("n_records", F.lit(0)).alias("n_records")
    )


def consumed_offsets(settings: DataFrame, commits: DataFrame, log: DataFrame) -> DataFrame:
    """``topic, partition, keep_from``: the offset that all readers of a partition have reached.

    Readers are direct-mode groups that subscribe to the topic and have stored
    positions for it. A position that is missing, unreadable or past the end
    proves nothing read, and counts as 0.
    """
    groups = off.subscriptions(settings).select("group_id", "topic").distinct()
    readers = groups.join(commits.select("group_id", "topic").distinct(), ["group_id", "topic"], "left_semi")
    ends = log.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end"))
    positions = off.valid_positions(commits)
    reached = ends.join(readers, "topic", "left").join(positions, off.POSITION_KEY, "left")
    usable = F.when(F.col("next_offset") <= F.col("end"), F.col("next_offset"))
    return reached.groupBy(*PARTITION_KEY).agg(F.min(F.coalesce(usable, F.lit(0))).alias("keep_from"))


def trim_consumed_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes the archive without records that every configured group has read.

    The trimmed archive goes to ``output``, a new folder by topic; the old one
    stays as it is, to be replaced once the new one is complete. The report
    shows what each partition loses and keeps.
    """
    log = tables.log_records(spark, data_dir)
    keep = cut_lineage(consumed_offsets(tables.job_settings(spark, data_dir), tables.offset_commits(spark, data_dir), log))
    marked = log.join(bounded_broadcast(keep), PARTITION_KEY)
    kept = F.col("offset") >= F.col("keep_from")
    output = output or os.path.join(new_run_dir(spark, "trimmed"), "log_records.parquet")
    write_partitioned(marked.where(kept).select(*log.columns), output, ["topic"])
    return marked.groupBy(*PARTITION_KEY, "keep_from").agg(
        F.count_if(~kept).alias("dropped_rows"),
        F.coalesce(F.sum(F.when(~kept, F.octet_length("value"))), F.lit(0)).cast("bigint").alias("dropped_bytes"),
        F.count_if(kept).alias("kept_rows"),
    )


def compact_archive(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merges the archive's many small files into few large ones by topic and hour, with an index.

    The compact archive is kept in ``output``; running again adds what has arrived
    since and leaves the rest alone. Reads from stored positions then open only the
    files that they need: pass the folder to ``positions.read_from_offsets``. The
    report is that index by partition and hour.
    """
    archive = CompactArchive(output or new_run_dir(spark, "compact"))
    archive.update(tables.log_records(spark, data_dir))
    return archive.hours(spark)


# Reference SQL (DuckDB, tables as views under their names) stating what the reports return.

_POSITIONS_CTE = r"""
positions AS (
  SELECT group_id, topic, "partition", znode_version,
         CASE WHEN regexp_full_match(regexp_replace(next_offset, '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(next_offset, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pos
  FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY znode_version DESC) = 1
)"""

REWIND_GROUP_TO_TIME_SQL = f"""
WITH {_POSITIONS_CTE}, web AS (SELECT * FROM log_records WHERE topic = 'web.access'), moved AS (
  SELECT p."partition", coalesce(
    (SELECT min("offset") FROM web w WHERE w."partition" = p."partition" AND timestamp_type <> -1
       AND CAST("timestamp" AS TIMESTAMP) >= TIMESTAMP '2024-03-04 05:00:00'),
    (SELECT max("offset") + 1 FROM web w WHERE w."partition" = p."partition"), 0) AS next_offset
  FROM (SELECT DISTINCT "partition" FROM topic_partitions WHERE topic = 'web.access') p
)
SELECT 'pv-counter' AS group_id, 'web.access' AS topic, m."partition", pos AS old_offset, m.next_offset,
       coalesce(znode_version + 1, 0) AS znode_version,
       (SELECT count(DISTINCT "offset") FROM web w WHERE w."partition" = m."partition" AND "offset" >= m.next_offset) AS n_records
FROM moved m LEFT JOIN positions p
  ON p.group_id = 'pv-counter' AND p.topic = 'web.access' AND p."partition" = m."partition"
"""

TRIM_CONSUMED_LOG_SQL = f"""
WITH {_POSITIONS_CTE}, readers AS (
  SELECT DISTINCT group_id, trim(t) AS topic
  FROM (SELECT group_id, unnest(string_split(topics, ',')) AS t FROM job_settings WHERE mode = 'direct')
  WHERE (group_id, trim(t)) IN (SELECT (group_id, topic) FROM offset_commits)
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS e FROM log_records GROUP BY ALL
), keep AS (
  SELECT e.topic, e."partition", min(CASE WHEN pos <= e THEN pos ELSE 0 END) AS keep_from
  FROM ends e LEFT JOIN readers r ON r.topic = e.topic
  LEFT JOIN positions p ON p.group_id = r.group_id AND p.topic = e.topic AND p."partition" = e."partition"
  GROUP BY ALL
)
SELECT topic, "partition", keep_from, count(*) FILTER ("offset" < keep_from) AS dropped_rows,
       coalesce(sum(octet_length(value)) FILTER ("offset" < keep_from), 0) AS dropped_bytes,
       count(*) FILTER ("offset" >= keep_from) AS kept_rows
FROM log_records JOIN keep USING (topic, "partition") GROUP BY ALL
"""

COMPACT_ARCHIVE_SQL = """
SELECT topic, "partition", batch_id // 360 AS hour_no, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS n_rows, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS n_bytes
FROM log_records GROUP BY ALL
"""
