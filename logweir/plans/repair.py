"""Putting right what a faulty release wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators import offsets as off
from logweir.operators.settings import JobSettings
from logweir.plans import jobs
from logweir.sinks import storage
from logweir.sinks.cells import CELL_SCHEMA, CellTable
from logweir.sources import tables
from logweir.streaming.jobs import JobRun


def repair_cells(spark: SparkSession, data_dir: str, job: JobSettings, table: CellTable, first_slot: int, state: str) -> JobRun:
    """Counts everything from ``first_slot`` on again and replaces all cells written for it.

    The group is set back to that slot in the stored positions under ``state``, the
    job runs from there, and where it then stands is stored as the next version.
    Cells of earlier slots stay as they are. A repair that was interrupted is
    repeated with the same ``state``: it goes on, and leaves the same cells.
    """
    positions = os.path.join(state, "positions")
    if not storage.is_complete(spark, positions):
        commits = tables.offset_commits(spark, data_dir)
        log = tables.log_records(spark, data_dir).where(F.col("topic").isin(list(job.topics)))
        rewound = off.next_versions(commits, job.group_id, off.positions_at_slot(log, first_slot))
        commits.unionByName(rewound).write.mode("overwrite").parquet(positions)
    run = jobs.run_app(spark, data_dir, job, os.path.join(state, "run"), positions, first_slot=first_slot)
    last_slot = run.ranges(spark).agg(F.max("batch_id")).first()[0]
    if last_slot is not None:
        counted = storage.read_parquet(spark, run.paths.cells, CELL_SCHEMA)
        table.replace_slots(counted, first_slot, last_slot, f"{job.app_name}-{os.path.basename(state)}")
    return run


def changed_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Messages whose visible count or its slot differs between two views; null where a view lacks the message."""
    views = [
        view.select(F.col("row_key").alias("message"), F.col("pv").alias(f"pv_{name}"), F.col("last_batch_id").alias(f"batch_{name}"))
        for view, name in ((before, "before"), (after, "after"))
    ]
    same = F.col("pv_before").eqNullSafe(F.col("pv_after")) & F.col("batch_before").eqNullSafe(F.col("batch_after"))
    return views[0].join(views[1], "message", "full").where(~same)
