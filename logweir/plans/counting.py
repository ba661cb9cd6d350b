"""Message counting, cells and sketches over a topic of the archived log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators import counting as cnt
from logweir.operators import decoding as dec
from logweir.session import new_run_dir
from logweir.sinks.cells import CellTable
from logweir.sources import tables

COUNTED_TOPIC = "web.access"
SKETCHED_TOPICS = ("web.access", "search.query")


def topic_messages(spark: SparkSession, data_dir: str, topic: str = COUNTED_TOPIC, charset: str = "UTF-8") -> DataFrame:
    """Every well-formed delivery of ``topic`` with its message, repeats included."""
    log = tables.log_records(spark, data_dir).where(F.col("topic") == topic)
    return dec.with_message(log, charset).where(F.col("envelope_error").isNull())


def count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return cnt.count_messages(topic_messages(spark, data_dir))


def to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cnt.to_cells(count_messages(spark, data_dir))


def write_cells(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Puts each slot's count cells into a versioned cell table and reads its current view."""
    table = CellTable(output or os.path.join(new_run_dir(spark, "write_cells"), "cells"))
    table.put(to_cells(spark, data_dir))
    return table.current_view(spark)


def top_messages_per_batch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return cnt.top_messages_per_batch(count_messages(spark, data_dir), k)


def top_current_messages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return cnt.top_current_messages(cnt.message_view(count_messages(spark, data_dir)), k)


def current_view_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return cnt.view_by_batch(count_messages(spark, data_dir))


def cell_store_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return cnt.store_current_view(tables.cell_store(spark, data_dir))


def merge_cells_into_store(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Appends this run's count cells as new versions and reports the merged current view.

    The existing store is read, never rewritten; the new versions go to a cell
    table as one write, so running the load again replaces that write instead
    of adding a second copy.
    """
    appended = CellTable(output or os.path.join(new_run_dir(spark, "merge_cells_into_store"), "cells"))
    appended.put(to_cells(spark, data_dir), "run")
    return cnt.merge_cells(tables.cell_store(spark, data_dir), appended.read(spark))


def wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cnt.wide_rows(tables.cell_store(spark, data_dir))


def approx_distinct_messages_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    log = dec.for_topics(tables.log_records(spark, data_dir), SKETCHED_TOPICS)
    bodies = dec.with_body(log).where(F.col("envelope_error").isNull())
    return cnt.approx_distinct_per_batch(bodies)


def approx_heavy_hitters(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    """The topic's messages with more than ``min_share`` of its traffic, from sketches of a bounded size."""
    return cnt.heavy_hitters(cnt.message_sketches(topic_messages(spark, data_dir)), min_share)


# Reference SQL (DuckDB, tables as views under their names) for the cell-store
# reports, which need no payload decoding.

CELL_STORE_CURRENT_VIEW_SQL = """
SELECT row_key, family, qualifier, max(version_ms) AS version_ms,
       upper(hex(arg_max(value, version_ms))) AS value_hex,
       CASE WHEN octet_length(arg_max(value, version_ms)) = 8
            THEN CAST(CAST(CAST(('0x' || hex(arg_max(value, version_ms))) AS UBIGINT) AS HUGEINT)
                      - CASE WHEN hex(arg_max(value, version_ms)) >= '8' THEN 18446744073709551616 ELSE 0 END
                      AS BIGINT) END AS count,
       count(DISTINCT version_ms) AS n_versions
FROM cell_store GROUP BY row_key, family, qualifier
"""
