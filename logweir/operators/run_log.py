"""Reports over the micro-batch run log: retries, slow batches, restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.slots import DEFAULT_CLOCK, SlotClock, seconds_between
from logweir.operators.joins import bounded_broadcast

ATTEMPT_KEY = ["app_name", "run_id", "batch_id", "attempt"]


def unique_attempts(attempts: DataFrame) -> DataFrame:
    """Repeated identical rows once."""
    return attempts.dropDuplicates(ATTEMPT_KEY)


def batch_retry_report(attempts: DataFrame) -> DataFrame:
    """Batches that needed more than one attempt across all runs."""
    a = unique_attempts(attempts)
    return (
        a.groupBy("app_name", "batch_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum((F.col("outcome") == "failed").cast("bigint")).alias("failures"),
            F.sum(F.col("outcome").isNull().cast("bigint")).alias("deaths"),
            F.count_distinct("run_id").alias("runs"),
            F.max(F.struct("run_id", "attempt", "outcome")).alias("_last"),
        )
        .where(F.col("attempts") > 1)
        .select(
            "app_name",
            "batch_id",
            "attempts",
            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
            F.coalesce("deaths", F.lit(0)).cast("bigint").alias("deaths"),
            "runs",
            F.col("_last.outcome").alias("final_outcome"),
        )
    )


def backlog_batches(attempts: DataFrame, settings: DataFrame, clock: SlotClock = DEFAULT_CLOCK) -> DataFrame:
    """Finished attempts that took longer than their application's trigger interval."""
    a = unique_attempts(attempts).where(F.col("finished_at").isNotNull())
    intervals = settings.select("app_name", "batch_seconds")
    duration = seconds_between(F.col("finished_at"), F.col("started_at"))
    delay = seconds_between(F.col("started_at"), clock.start(F.col("batch_id")))
    return (
        a.join(bounded_broadcast(intervals), "app_name")
        .select(*ATTEMPT_KEY, duration.alias("duration_s"), delay.alias("delay_s"), "batch_seconds")
        .where(F.col("duration_s") > F.col("batch_seconds"))
    )


def restart_points(attempts: DataFrame) -> DataFrame:
    """Each run of each application: its slot range, start time, death and replay."""
    a = unique_attempts(attempts)
    runs = a.groupBy("app_name", "run_id").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.min("started_at").alias("started_at"),
        F.max(F.col("finished_at").isNull()).alias("died"),
    )
    attempted = a.select("app_name", F.col("run_id") + 1, "batch_id").distinct().toDF(
        "app_name", "run_id", "first_batch_id"
    ).withColumn("_replayed", F.lit(True))
    return runs.join(attempted, ["app_name", "run_id", "first_batch_id"], "left").select(
        "app_name",
        "run_id",
        "first_batch_id",
        "last_batch_id",
        "started_at",
        "died",
        F.when(F.col("_replayed"), F.col("first_batch_id")).alias("replayed_batch_id"),
    )


def succeeded_slots(attempts: DataFrame, app_name: str) -> DataFrame:
    """Slots with at least one succeeded attempt of the application."""
    return (
        attempts.where((F.col("app_name") == app_name) & (F.col("outcome") == "succeeded"))
        .select("batch_id")
        .distinct()
    )


def safe_through_slot(consumed_slots: DataFrame, succeeded: DataFrame) -> int | None:
    """Largest consumed slot such that it and every earlier consumed slot succeeded.

    ``None`` when the first consumed slot did not succeed. Both inputs hold one
    row per slot, and only two scalars reach the driver.
    """
    marked = consumed_slots.join(succeeded.withColumn("_ok", F.lit(True)), "batch_id", "left")
    first_bad = marked.where(F.col("_ok").isNull()).agg(F.min("batch_id")).first()[0]
    if first_bad is not None:
        marked = marked.where(F.col("batch_id") < F.lit(first_bad))
    return marked.agg(F.max("batch_id")).first()[0]
