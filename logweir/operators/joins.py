"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check runs a bounded count (``limit(max_rows + 1)``), so a side that
    turns out large falls back to a shuffled join instead of exhausting memory.
    Use it for sides that are cheap to compute and whose size follows
    configuration (groups, partitions, applications). A small side derived
    from the log is better joined plainly: adaptive execution measures it and
    broadcasts it without computing it twice.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Inputs smaller than this (by the optimizer's estimate) are not worth a shuffle
# before a Python stage; those with more than the second figure for each core
# span enough partitions anyway.
SPREAD_MIN_BYTES = 4 << 20
SPREAD_MAX_BYTES_PER_CORE = 16 << 20


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for scans); no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread_for_python(df: DataFrame, min_bytes: int = SPREAD_MIN_BYTES) -> DataFrame:
    """Spreads the rows of a small input over all cores before a Python stage.

    A Python UDF runs one worker per partition, and a table stored as a few large
    row groups scans into a few partitions, leaving most cores idle. Inputs that
    already span at least one partition per core, as any large table does, are
    returned unchanged, so no shuffle is added where parallelism exists; so are
    inputs too small for the shuffle to pay off. Only the optimizer's estimate is
    asked: counting partitions would run every shuffle below.
    """
    if df.isStreaming:
        return df  # a stream's partitions are known per micro-batch only
    cores = df.sparkSession.sparkContext.defaultParallelism
    if min_bytes <= estimated_bytes(df) <= cores * SPREAD_MAX_BYTES_PER_CORE:
        return df.repartition(cores)
    return df
