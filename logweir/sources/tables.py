"""Schemas and readers for the tables a log deployment keeps.

Every reader takes the folder holding the tables; nothing here names a
particular location. Reads are declared with explicit schemas where the
layout is fixed, so scans prune columns and push filters into Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

TOPIC_PARTITIONS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("leader", T.IntegerType(), True),
        T.StructField("replicas", T.ArrayType(T.IntegerType()), True),
        T.StructField("isr", T.ArrayType(T.IntegerType()), True),
    ]
)

OFFSET_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("next_offset", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("znode_version", T.IntegerType(), True),
    ]
)

CELL_STORE_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType(), True),
        T.StructField("family", T.StringType(), True),
        T.StructField("qualifier", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("version_ms", T.LongType(), True),
    ]
)

JOB_SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("app_name", T.StringType(), True),
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topics", T.StringType(), True),
        T.StructField("batch_seconds", T.IntegerType(), True),
        T.StructField("commit_every", T.IntegerType(), True),
        T.StructField("charset", T.StringType(), True),
        T.StructField("decoder", T.StringType(), True),
        T.StructField("processor", T.StringType(), True),
        T.StructField("mode", T.StringType(), True),
    ]
)

BATCH_ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("app_name", T.StringType(), True),
        T.StructField("run_id", T.IntegerType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("outcome", T.StringType(), True),
    ]
)

SCHEMAS = {
    "log_records": LOG_RECORDS_SCHEMA,
    "topic_partitions": TOPIC_PARTITIONS_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "cell_store": CELL_STORE_SCHEMA,
    "job_settings": JOB_SETTINGS_SCHEMA,
    "batch_attempts": BATCH_ATTEMPTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``data_dir`` with its declared schema, if any."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_records")


def topic_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_partitions")


def offset_commits(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stored positions: those kept with the tables, or those in ``path``, as a rewind or an earlier run left them."""
    if path:
        return spark.read.schema(OFFSET_COMMITS_SCHEMA).parquet(path)
    return read_table(spark, data_dir, "offset_commits")


def cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_store")


def job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_settings")


def batch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_attempts")
