"""An archive of few large files by topic and hour, with an index of the offsets in each file.

Every compaction writes the hours that have changed into a folder of its own, and
then an index that lists all current files. Readers go by the newest complete index,
so an earlier state of the archive stays readable while the next one is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logweir.functions.slots import hour_no
from logweir.operators import offsets as off
from logweir.operators.joins import bounded_broadcast
from logweir.sinks import storage
from logweir.sources.tables import LOG_RECORDS_SCHEMA

# Rows that one task sorts and writes to a file, in memory, and what a row takes there besides key and payload.
FILE_BYTES, ROW_BYTES = 256 << 20, 160
HOUR_KEY = ["topic", "hour_no"]
RUN_KEY = [*HOUR_KEY, "partition", "run"]
INDEX_SCHEMA = (
    "file string, topic string, hour_no bigint, partition int, first_offset bigint, last_offset bigint, "
    "n_rows bigint, n_bytes bigint"
)


def runs_and_tasks(log: DataFrame, changed: DataFrame, file_bytes: int) -> tuple[DataFrame, DataFrame, int]:
    """The ``changed`` hours of ``log`` cut into short runs of offsets, the task of each run, and the number of tasks.

    Topics differ in the size of their rows, so ranges of equally many rows would give some
    tasks far more to hold than others. Here the bytes of runs are added up in the order of
    topic, hour, partition and offset, and a new task begins every ``file_bytes``. A run holds
    about a quarter of that at most, so that the last one of a task adds little.
    """
    lengths = [F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint") for c in ("key", "value")]
    sizes = F.sum(lengths[0] + lengths[1] + ROW_BYTES).alias("n_bytes"), F.count(F.lit(1)).alias("n_rows")
    hours, before = [], 0
    to_write = log.join(F.broadcast(changed), HOUR_KEY, "left_semi")  # a row per topic and hour
    for r in to_write.groupBy(*HOUR_KEY).agg(*sizes).orderBy(*HOUR_KEY).collect():
        hours.append((r["topic"], r["hour_no"], before, max(1, file_bytes * r["n_rows"] // (4 * r["n_bytes"]))))
        before += r["n_bytes"]
    starts = log.sparkSession.createDataFrame(hours, "topic string, hour_no bigint, before bigint, run_offsets bigint")
    rows = log.join(F.broadcast(starts), HOUR_KEY).withColumn("run", F.floor(F.col("offset") / F.col("run_offsets")))

    earlier = Window.partitionBy(*HOUR_KEY).orderBy("partition", "run").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("before") + F.coalesce(F.sum("n_bytes").over(earlier), F.lit(0))
    runs = rows.groupBy(*RUN_KEY, "before").agg(*sizes)
    tasks = runs.select(*RUN_KEY, F.floor(place / file_bytes).cast("int").alias("task"))
    return rows.select(*log.columns, "run"), tasks, max(1, -(-before // file_bytes))


class CompactArchive:
    """``files/version=N/topic=.../hour_no=.../`` and ``index/version=N/`` under ``path``."""

    def __init__(self, path: str):
        self.path = path
        self.files_path = os.path.join(path, "files")

    def _index_path(self, version: int) -> str:
        return os.path.join(self.path, "index", f"version={version}")

    def _version(self, spark: SparkSession) -> int:
        """The newest version whose index is complete; 0 before the first."""
        names = storage.child_names(spark, os.path.join(self.path, "index"))
        found = sorted((int(n.split("=")[1]) for n in names if n.startswith("version=")), reverse=True)
        return next((v for v in found if storage.is_complete(spark, self._index_path(v))), 0)

    def index(self, spark: SparkSession) -> DataFrame:
        """Per file and partition in it: the offsets, rows and payload bytes there."""
        return storage.read_parquet(spark, self._index_path(self._version(spark)), INDEX_SCHEMA)

    def hours(self, spark: SparkSession) -> DataFrame:
        """The index summed up by partition and hour."""
        return self.index(spark).groupBy("topic", "partition", "hour_no").agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_bytes").alias("n_bytes"),
        )

    def update(self, log: DataFrame, file_bytes: int = FILE_BYTES) -> None:
        """Brings the archive to the state of ``log``, of which it may hold a part already.

        An hour of a topic is written again only if its number of rows has changed:
        a log only grows, or loses rows to retention. Rows stay as they are, repeated
        deliveries included. They are sorted by partition and offset, so that a file
        covers few offsets, and a partition that holds most rows is still written by
        many tasks. A task gets about ``file_bytes`` of them, measured before
        compression, since that is what it has to sort.
        """
        spark = log.sparkSession
        version = self._version(spark)
        index = self.index(spark)
        log = log.withColumn("hour_no", hour_no(F.col("batch_id")))
        archived = index.groupBy(*HOUR_KEY).agg(F.sum("n_rows").alias("n_archived"))
        hours = log.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("n_rows")).join(archived, HOUR_KEY, "full")
        states = hours.select(*HOUR_KEY, "n_rows", (~F.col("n_rows").eqNullSafe(F.col("n_archived"))).alias("changed")).collect()
        changed = spark.createDataFrame([r[:2] for r in states if r["changed"]], "topic string, hour_no bigint")
        if not any(r["changed"] for r in states):
            return
        rows, tasks, n_tasks = runs_and_tasks(log, changed, file_bytes)
        order = [*HOUR_KEY, "partition", "offset"]
        files = os.path.join(self.files_path, f"version={version + 1}")
        tasks.persist()  # it is counted before it is joined
        try:
            dealt = rows.join(bounded_broadcast(tasks), RUN_KEY, "left").repartitionById(n_tasks, "task")
            written = dealt.drop("run", "task").sortWithinPartitions(*order)
            written.write.mode("overwrite").partitionBy(*HOUR_KEY).parquet(files)
        finally:
            tasks.unpersist()

        size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
        listed = self._read(spark, [files]).groupBy(F.col("_metadata.file_path").alias("file"), *HOUR_KEY, "partition").agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(size).alias("n_bytes"),
        )
        kept = index.join(F.broadcast(changed), HOUR_KEY, "left_anti")
        kept.unionByName(listed).coalesce(1).write.mode("overwrite").parquet(self._index_path(version + 1))

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        schema = StructType([*LOG_RECORDS_SCHEMA.fields, StructField("hour_no", LongType())])
        return spark.read.schema(schema).option("basePath", self.files_path).parquet(*paths)

    def _records(self, spark: SparkSession, index: DataFrame) -> DataFrame:
        files = [r["file"] for r in index.select("file").distinct().collect()]
        if not files:
            return spark.createDataFrame([], LOG_RECORDS_SCHEMA)
        return self._read(spark, files).select(*LOG_RECORDS_SCHEMA.fieldNames())

    def read(self, spark: SparkSession) -> DataFrame:
        """All records, with the columns of the log."""
        return self._records(spark, self.index(spark))

    def read_from(self, positions: DataFrame, topic: str | None = None) -> DataFrame:
        """Records at or after each partition's position; a partition without one is read whole.

        Only files that can hold such records are opened: those whose last offset is
        not below the position of its partition.
        """
        spark = positions.sparkSession
        index = self.index(spark) if topic is None else self.index(spark).where(F.col("topic") == topic)
        positions = bounded_broadcast(positions.select(*off.PARTITION_KEY, "next_offset"))
        ahead = index.join(positions, off.PARTITION_KEY, "left").where("last_offset >= coalesce(next_offset, 0)")
        log = self._records(spark, ahead)
        return off.read_from_positions(log if topic is None else log.where(F.col("topic") == topic), positions)
