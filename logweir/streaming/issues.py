"""A processor that groups error reports into issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.charsets import collapse_replacements
from logweir.operators.decoding import RECORD_KEY, first_deliveries
from logweir.sinks import storage
from logweir.sinks.tables import write_partitioned
from logweir.streaming.jobs import QUARANTINE_SCHEMA, BatchContext, JobPaths

REPORT_SCHEMA = (
    "topic string, partition int, offset bigint, batch_id bigint, error string, top_frame string, host string, "
    "write_id string"
)


def error_of(message: Column) -> Column:
    """The first line without its time, level and thread, which end at the first ``] ``."""
    line = F.substring_index(message, "\n", 1)
    start = F.locate("] ", line)
    return F.when(start > 0, F.substring(line, start + 2, F.length(line))).otherwise(line)


def top_frame_of(message: Column) -> Column:
    """The second line without surrounding white space; null when there is none."""
    rest = F.substring(message, F.locate("\n", message) + 1, F.length(message))
    frame = F.regexp_replace(F.substring_index(rest, "\n", 1), r"\A\s+|\s+\z", "")
    return F.when(message.contains("\n") & (rest != ""), frame)


class ErrorIssues:
    """Issues by error and top stack frame, with counts, hosts, and first and last sighting.

    What is needed of each report is kept by micro-batch, so totals go on after a
    restart and a report delivered again later still counts once. Hosts come
    from the headers, which the job's decoder must keep.
    """

    def __call__(self, good: DataFrame, ctx: BatchContext) -> None:
        message = collapse_replacements("message")
        reports = good.select(
            *RECORD_KEY, "batch_id", error_of(message).alias("error"), top_frame_of(message).alias("top_frame"),
            F.col("headers").getItem("host").alias("host"), F.lit(ctx.write_id).alias("write_id"),
        )
        write_partitioned(reports, ctx.paths.reports, ["write_id"])

    @staticmethod
    def output(spark: SparkSession, paths: JobPaths) -> DataFrame:
        reports = storage.read_parquet(spark, paths.reports, REPORT_SCHEMA)
        malformed = storage.read_parquet(spark, paths.quarantine, QUARANTINE_SCHEMA).select(*RECORD_KEY, "batch_id", "reason")
        records = first_deliveries(
            reports.unionByName(malformed, allowMissingColumns=True), "error", "top_frame", "host", "reason"
        )
        return records.where("reason is null").groupBy("error", "top_frame").agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("host").alias("n_hosts"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
