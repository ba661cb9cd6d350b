"""Partitioned Parquet tables written idempotently.

Writes replace only the partitions present in the written rows (dynamic
partition overwrite), so replaying a slot rewrites its folders instead of
appending a second copy, and other slots stay untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import bounded_broadcast

# Rows of a folder that one task writes.
FILE_ROWS = 1_000_000


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet",
                      **options: str) -> None:
    """Writes ``df`` under ``path``, replacing just the partitions it contains."""
    (
        df.write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **options)
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def dealt_by_folder(rows: DataFrame, folders: Sequence[str], counted: DataFrame | None = None,
                    file_rows: int = FILE_ROWS) -> DataFrame:
    """Deals ``rows`` to tasks so that each folder gets one file, or one for every ``file_rows`` rows.

    A task opens a file in each folder that it has rows for, so rows written as they
    come make up to as many files as there are tasks, times folders. Opening files takes
    most of the time where folders are small; so they are spread over all tasks, however
    few bytes they hold. A large folder is split by ``offset``. The rows of a stream can't
    be counted beforehand: ``counted`` is the table that it reads.
    """
    spark = rows.sparkSession
    n_files = F.ceil(F.count(F.lit(1)) / file_rows).alias("n_files")
    sizes = (rows if counted is None else counted).groupBy(*folders).agg(n_files)
    total, most = sizes.agg(F.sum("n_files"), F.max("n_files")).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    tasks = max(1, min(tasks, total or 1))
    if (most or 1) == 1:
        return rows.repartition(tasks, *folders)
    large = bounded_broadcast(sizes.where(F.col("n_files") > 1))
    part = F.pmod("offset", F.coalesce("n_files", F.lit(1)))
    return rows.join(large, list(folders), "left").repartition(tasks, *folders, part).select(*rows.columns)
