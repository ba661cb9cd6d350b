"""Tables written between the steps of an operator, and reading text in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.session import new_run_dir

# Rows whose texts are held as Python objects at a time.
SLICE_ROWS = 256


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared checkpoint folder and reads it back.

    Later steps then start from files that outlive any executor, read only the
    columns they need, and see the same rows each time, also when ``df`` numbers
    its rows. The files stay until the checkpoint folder is cleared.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def numbered(df: DataFrame, row: str, name: str) -> DataFrame:
    """``df`` with a unique number per row, written so that the numbers never change."""
    return staged(df.withColumn(row, F.monotonically_increasing_id()), name)


def hash_sample(df: DataFrame, n: int, total: int, *columns: str) -> DataFrame:
    """``n`` of about ``total`` rows, or all if there are fewer, chosen by a hash of ``columns``.

    Tasks send their best rows to the driver before those are merged. So only rows
    with a low hash take part: about 2 ``n``, however many tasks there are.
    """
    chosen = F.xxhash64(*columns)
    highest = min((1 << 63) - 1, int(2 * n / max(1, total) * (1 << 63)))
    return df.where(F.shiftrightunsigned(chosen, 1) <= highest).orderBy(chosen, *columns).limit(n)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The strings of a column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()
