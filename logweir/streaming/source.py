"""Record streams: the archived log read as a stream, or a live Kafka topic.

Both give the record columns ``key, value, topic, partition, offset,
timestamp`` (plus ``timestamp_type``). The archive also carries ``batch_id``,
the slot each record was fetched in; a live stream gets its slot from the
micro-batch that reads it (see :func:`with_slot`).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.topics import parse_topic_list
from logweir.sinks import storage
from logweir.sources.tables import LOG_RECORDS_SCHEMA

KAFKA_EARLIEST = -2
KAFKA_LATEST = -1

# Input bytes per micro-batch when an archive backlog is drained. A micro-batch
# is persisted while its processor, quarantine and ranges read it, so this
# bounds what a cluster holds at once; it is still many task waves wide.
DEFAULT_MAX_BYTES_PER_TRIGGER = 256 << 30


def log_stream(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = DEFAULT_MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Streams an archived log: a folder of Parquet files or one Parquet file.

    The declared log schema is used, so no file is sampled for inference, and
    a folder landed by topic and slot (``archive_log_by_batch``) is read with
    those folder names as columns; the topic filter prunes folders. Each
    micro-batch takes at most ``max_files_per_trigger`` files or
    ``max_bytes_per_trigger`` bytes (at least one file).
    """
    reader = spark.readStream.schema(LOG_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if storage.is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    df = reader.parquet(path)
    return select_topics(df, topics)


def select_topics(df: DataFrame, topics: Iterable[str] | str | None) -> DataFrame:
    """Rows of the listed topics; a string is parsed as a comma-separated list."""
    if topics is None:
        return df
    names = parse_topic_list(topics) if isinstance(topics, str) else list(topics)
    return df.where(F.col("topic").isin(names))


def kafka_options(
    bootstrap_servers: str,
    topics: Iterable[str] | str,
    starting_offsets: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for Spark's Kafka source.

    ``extra`` holds pass-through options (``kafka.*`` consumer settings,
    ``maxOffsetsPerTrigger``, ...); they override the ones built here.
    """
    names = parse_topic_list(topics) if isinstance(topics, str) else list(topics)
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(names),
        "startingOffsets": starting_offsets or "earliest",
        "failOnDataLoss": "true",
    }
    opts.update(dict(extra or {}))
    return opts


def starting_offsets_json(positions: Iterable[tuple[str, int, int]]) -> str:
    """``startingOffsets`` JSON from (topic, partition, next_offset) triples.

    Use ``KAFKA_EARLIEST`` / ``KAFKA_LATEST`` as offsets for partitions to read
    from the beginning or the end. The positions come from a table with one
    row per partition.
    """
    out: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        out.setdefault(topic, {})[str(int(partition))] = int(offset)
    return json.dumps(out, sort_keys=True)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str] | str,
    starting_offsets: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """A live record stream from Kafka with the log's column names.

    Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(bootstrap_servers, topics, starting_offsets, extra).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "key", "value", "topic", "partition", "offset", "timestamp", F.col("timestampType").alias("timestamp_type")
    )


@dataclass(frozen=True)
class KafkaSource:
    """Where a job reads live records: brokers plus pass-through reader options."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)


def kafka_starting_offsets(committed: Iterable[str], positions: Iterable[tuple[str, int, int]],
                           partitions: Iterable[tuple[str, int]], fresh: Iterable[str] = ()) -> str:
    """``startingOffsets`` for a direct-mode start, naming every partition.

    In ``committed`` topics a partition with a position starts there and one
    without starts at its beginning; partitions of ``fresh`` topics (never
    committed by the group) start at the latest offset. ``positions`` and
    ``partitions`` have one entry per partition.
    """
    old, new = set(committed), set(fresh)
    start = {(t, int(p)): int(o) for t, p, o in positions if t in old}
    for t, p in partitions:
        if t in old:
            start.setdefault((t, int(p)), KAFKA_EARLIEST)
        elif t in new:
            start[(t, int(p))] = KAFKA_LATEST
    return starting_offsets_json((t, p, o) for (t, p), o in sorted(start.items()))


def with_slot(batch: DataFrame, batch_id: int) -> DataFrame:
    """Gives a micro-batch of a live stream its slot number as ``batch_id``."""
    if "batch_id" in batch.columns:
        return batch
    return batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
