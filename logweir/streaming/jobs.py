"""Configured streaming applications over a record log.

One path serves every application:

    resolve start positions (bootstrapping never-consumed topics at their end)
    -> stream the subscribed topics from those positions
    -> per micro-batch: decode as configured, quarantine malformed payloads,
       run the processor, save the offset ranges, publish positions after every
       N-th slot
    -> Spark commits the micro-batch to the checkpoint.

A micro-batch may cover several slots while a backlog is drained; everything
slot-related (counts, versions, ranges, commit cadence) keys on the
``batch_id`` column, so results do not depend on how the input was cut into
micro-batches. Outputs are written per micro-batch into folders named by its
id, so a replay after a failure rewrites them instead of adding to them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions import charsets
from logweir.functions.delimited import field, reject_reason, split_fields
from logweir.operators import counting as cnt
from logweir.operators import decoding as dec
from logweir.operators import offsets as off
from logweir.operators.joins import bounded_broadcast
from logweir.operators.settings import JobSettings
from logweir.sinks.cells import CellTable
from logweir.sinks.positions import HISTORY_COLUMNS, PositionStore
from logweir.sinks import storage
from logweir.sinks.relational import ParquetTable
from logweir.sinks.tables import write_partitioned
from logweir.sinks.text import TextFolders
from logweir.sources.tables import LOG_RECORDS_SCHEMA
from logweir.streaming.rows import RowHandler, handle_rows
from logweir.streaming.runner import named_object, run_until_caught_up, start_stream
from logweir.streaming.source import KafkaSource, kafka_starting_offsets, kafka_stream, log_stream, with_slot

ECHO_PREFIX = "process: "
# Lines the echo processor prints when it opens and closes a partition.
ECHO_OPEN_MARKER = "init..."
ECHO_CLOSE_MARKER = "close..."


@dataclass(frozen=True)
class JobPaths:
    """Where one run of an application keeps its state and output."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return os.path.join(self.root, name)


@dataclass
class BatchContext:
    spark: SparkSession
    job: JobSettings
    paths: JobPaths
    write_id: str
    batch_id: int


Processor = Callable[[DataFrame, BatchContext], None]


def write_id_of(batch_id: int, scope: str = "") -> str:
    """Folder name of a micro-batch's writes.

    ``scope`` names the checkpoint the micro-batch belongs to: micro-batch ids
    restart at 0 with a new checkpoint, so without it a new run writing into a
    shared table would replace an earlier run's folders. Within one scope the
    names sort in micro-batch order.
    """
    prefix = f"{scope}-" if scope else ""
    return f"{prefix}{int(batch_id):010d}"


def checkpoint_scope(checkpoint_location: str) -> str:
    """A short stable name for a checkpoint location."""
    return hashlib.sha1(checkpoint_location.encode("utf-8")).hexdigest()[:10]


# ---------------------------------------------------------------- decoding


def decode_batch(batch: DataFrame, decoder: str, charset: str | None, collapse: bool = False) -> DataFrame:
    """Adds ``message``, ``headers`` and ``envelope_error`` as the decoder says.

    ``body`` decodes the envelope body in ``charset``; ``event`` also keeps
    the headers; ``raw`` reads the whole value as UTF-8 with empty headers.
    """
    if decoder == "raw":
        out = batch.select(
            *batch.columns,
            F.make_valid_utf8(F.col("value").cast("string")).alias("message"),
            F.create_map().cast("map<string,string>").alias("headers"),
            F.when(F.col("value").isNull(), F.lit("null")).alias("envelope_error"),
        )
    else:
        with_parts = dec.with_event(batch) if decoder == "event" else dec.with_body(batch)
        headers = F.col("headers") if decoder == "event" else F.lit(None).cast("map<string,string>")
        out = with_parts.select(
            *batch.columns,
            charsets.decode_text("body", charset).alias("message"),
            headers.alias("headers"),
            "envelope_error",
        )
    if collapse:
        out = out.withColumn("message", charsets.collapse_replacements("message"))
    return out


# ---------------------------------------------------------------- processors


class CountToCells:
    """Counts each whole message per slot and puts the counts as versioned cells.

    Every ``snapshot_every``-th micro-batch also saves the current view, so
    readers of a long-running table start from it.
    """

    def __init__(self, snapshot_every: int = 100):
        self.snapshot_every = max(int(snapshot_every), 1)

    def __call__(self, good: DataFrame, ctx: BatchContext) -> None:
        counts = cnt.count_messages(good.select("batch_id", "message"))
        table = CellTable(ctx.paths.cells)
        table.put(cnt.to_cells(counts), ctx.write_id)
        if (int(ctx.batch_id) + 1) % self.snapshot_every == 0:
            table.snapshot(ctx.spark, ctx.write_id)

    @staticmethod
    def output(spark: SparkSession, paths: JobPaths) -> DataFrame:
        return CellTable(paths.cells).current_view(spark)


STUDENT_COLUMNS = ["name", "age"]


class DelimitedToTable:
    """Splits tab-separated messages into ``name, age`` and appends them to a table.

    Short rows are quarantined with their reason. ``target`` is a
    :class:`~logweir.sinks.relational.JdbcTable` on a cluster with a database,
    or a :class:`~logweir.sinks.relational.ParquetTable`.
    """

    def __init__(self, target=None):
        self.target = target

    def _target(self, paths: JobPaths):
        return self.target if self.target is not None else ParquetTable(paths.student)

    def __call__(self, good: DataFrame, ctx: BatchContext) -> None:
        parts = split_fields("message")
        rows = good.select(
            "topic", "partition", "offset", "batch_id", "message",
            field(parts, 0).alias("name"), field(parts, 1).alias("age"),
            reject_reason("message").alias("reason"),
        )
        self._target(ctx.paths).append(rows.where(F.col("reason").isNull()), STUDENT_COLUMNS, ctx.write_id)
        short = rows.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "batch_id", F.col("message").cast("binary").alias("value"), "reason"
        )
        write_quarantine(short, ctx.paths.rejects, ctx.write_id)

    def output(self, spark: SparkSession, paths: JobPaths) -> DataFrame:
        return self._target(paths).read(spark).select(*STUDENT_COLUMNS)


def echo_lines(messages: DataFrame) -> DataFrame:
    """Echo output of ``messages``: a prefixed line for each, and a start and an end
    marker for each log partition of each slot.

    Kinds are constants, in a table of their own for the markers, so that a filter for
    lines also drops the search for partitions from the plan.
    """
    run = ["batch_id", "topic", "partition"]
    lines = messages.select(F.lit("line").alias("kind"), *run, "offset", F.concat(F.lit(ECHO_PREFIX), "message").alias("line"))
    markers = messages.sparkSession.sql(
        f"SELECT * FROM VALUES ('start', '{ECHO_OPEN_MARKER}'), ('end', '{ECHO_CLOSE_MARKER}') AS markers(kind, line)"
    )
    ends = messages.select(*run).distinct().crossJoin(markers)
    return lines.unionByName(ends, allowMissingColumns=True)


class EchoToText:
    """Writes ``process: <message>`` lines, one text folder per slot, plus markers."""

    def __call__(self, good: DataFrame, ctx: BatchContext) -> None:
        out = echo_lines(good)
        TextFolders(ctx.paths.text).write(out.where(F.col("kind") == "line"), ctx.write_id)
        markers = out.where(F.col("kind") != "line").withColumn("write_id", F.lit(ctx.write_id))
        write_partitioned(markers, ctx.paths.markers, ["write_id"])

    @staticmethod
    def output(spark: SparkSession, paths: JobPaths) -> DataFrame:
        return TextFolders(paths.text).read(spark)


class HandledRows:
    """Runs a row handler on every message and keeps the rows it returns."""

    def __init__(self, handler: type[RowHandler]):
        self.handler = handler

    def __call__(self, good: DataFrame, ctx: BatchContext) -> None:
        messages = good.select("batch_id", *dec.RECORD_KEY, "message")
        out = handle_rows(messages, self.handler, self.handler.output_schema)
        write_partitioned(out.withColumn("write_id", F.lit(ctx.write_id)), ctx.paths.handled, ["write_id"])

    def output(self, spark: SparkSession, paths: JobPaths) -> DataFrame:
        schema = f"{self.handler.output_schema}, write_id string"
        return storage.read_parquet(spark, paths.handled, schema).drop("write_id")


PROCESSORS: dict[str, Callable[[], Processor]] = {
    "count_to_cells": CountToCells,
    "delimited_to_jdbc": DelimitedToTable,
    "echo": EchoToText,
}


def resolve_processor(job: JobSettings, processor: Processor | type[RowHandler] | str | None = None) -> Processor:
    """The processor to run ``job`` with: its configured one, or the user's.

    The user's is a function of a micro-batch and its context, a
    :class:`~logweir.streaming.rows.RowHandler` class, or the dotted name of either.
    """
    if processor is None:
        return PROCESSORS[job.processor]()
    found = named_object(processor) if isinstance(processor, str) else processor
    if isinstance(found, type) and issubclass(found, RowHandler):
        return HandledRows(found)
    return found() if isinstance(found, type) else found


RANGES_SCHEMA = (
    "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint, n_records bigint, "
    "write_id string"
)
START_SCHEMA = "topic string, partition int, next_offset bigint"
QUARANTINE_SCHEMA = (
    "topic string, partition int, offset bigint, batch_id bigint, value binary, reason string, write_id string"
)


def write_quarantine(bad: DataFrame, path: str, write_id: str) -> None:
    cols = ["topic", "partition", "offset", "batch_id", "value", "reason"]
    write_partitioned(bad.select(*cols).withColumn("write_id", F.lit(write_id)), path, ["write_id"])


# ---------------------------------------------------------------- positions


def start_positions(job: JobSettings, commits: DataFrame, log: DataFrame) -> DataFrame:
    """``topic, partition, next_offset`` a direct-mode run starts from.

    Topics the group has committed keep their usable stored positions (other
    partitions start at their beginning); topics never committed start at the
    end of each partition holding records. The log is scanned only when some
    topic was never committed.
    """
    topics = list(job.topics)
    mine = commits.where((F.col("group_id") == job.group_id) & F.col("topic").isin(topics))
    stored = off.valid_positions(mine).select("topic", "partition", "next_offset")
    committed = {r.topic for r in mine.select("topic").distinct().collect()}  # at most the listed topics
    fresh_topics = [t for t in topics if t not in committed]
    if not fresh_topics:
        return stored
    fresh = (
        log.where(F.col("topic").isin(fresh_topics))
        .groupBy("topic", "partition")
        .agg((F.max("offset") + 1).alias("next_offset"))
    )
    return stored.unionByName(fresh)


def persisted_start_positions(spark: SparkSession, job: JobSettings, commits: DataFrame,
                              log: DataFrame, paths: JobPaths) -> DataFrame:
    """Start positions, saved before the stream first starts and reused on restart."""
    path = paths.start_positions
    if not storage.is_complete(spark, path):
        start_positions(job, commits, log).write.mode("overwrite").parquet(path)
    return spark.read.schema(START_SCHEMA).parquet(path)


@dataclass
class Unpublished:
    """The micro-batch that published last and those since, whose ranges the next commit is made of.

    Kept between micro-batches, so that folders are listed only after a start.
    """

    previous: str | None = None
    writes: list[str] | None = None

    def add(self, spark: SparkSession, paths: JobPaths, write_id: str) -> DataFrame:
        """Adds a micro-batch; returns the ranges since the last one that published, its own included."""
        if self.writes is None:
            self.previous = PositionStore(paths.positions).latest_write_before(spark, write_id)
            names = sorted(n.removeprefix("write_id=") for n in storage.child_names(spark, paths.ranges) if n.startswith("write_id="))
            self.writes = [n for n in names if (self.previous or "") <= n < write_id]
        self.writes.append(write_id)
        folders = [os.path.join(paths.ranges, f"write_id={w}") for w in self.writes]
        return spark.read.schema(RANGES_SCHEMA).option("basePath", paths.ranges).parquet(*folders)

    def published(self, spark: SparkSession, paths: JobPaths, write_id: str) -> None:
        """Starts anew from a micro-batch, if it had anything to publish."""
        if storage.exists(spark, os.path.join(paths.positions, f"write_id={write_id}")):
            self.previous, self.writes = write_id, [write_id]


def publish_positions(spark: SparkSession, job: JobSettings, batch: DataFrame, paths: JobPaths, write_id: str,
                      unpublished: Unpublished) -> None:
    """Saves this micro-batch's ranges, then publishes the commits its slots complete.

    Slot numbering and cadence are derived from saved state, so they carry over
    restarts: the last published commit gives the slots already covered and
    every partition's position, and only the ranges after its slot are
    numbered again. Each commit covers every partition read so far.
    """
    ranges = off.batch_offset_ranges(batch).withColumn("write_id", F.lit(write_id))
    write_partitioned(ranges, paths.ranges, ["write_id"])
    store = PositionStore(paths.positions)
    all_ranges = unpublished.add(spark, paths, write_id)
    here = batch.select(F.col("batch_id").alias("commit_batch_id")).distinct()
    # Only the last micro-batch that published is read: its last commit lists
    # every partition read so far, and later ranges sit in later folders.
    previous = unpublished.previous
    n = max(int(job.commit_every), 1)
    again = None
    if previous is None:
        tail, first_k, base = all_ranges.drop("write_id"), 0, None
    else:
        commits = store.commits_of(spark, previous)
        last_no, last_slot = commits.agg(F.max("commit_no"), F.max("commit_batch_id")).first()
        last_no, last_slot = int(last_no), int(last_slot)
        base = commits.where(F.col("commit_no") == F.lit(last_no)).select("topic", "partition", "next_offset")
        tail = all_ranges.where((F.col("write_id") >= F.lit(previous)) & (F.col("batch_id") > F.lit(last_slot)))
        tail = tail.drop("write_id")
        first_k = (last_no + 1) * n
        # A slot can be read in parts: a later part of one that was committed moves that commit on.
        late = ranges.where(F.col("batch_id") <= F.lit(last_slot)).select("topic", "partition", F.col("until_offset").alias("next_offset"))
        if not late.isEmpty():
            base = base.unionByName(late).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
            again = base.select(
                F.lit(job.group_id).alias("group_id"), "topic", "partition",
                F.lit(last_no).cast("bigint").alias("commit_no"), F.lit(last_slot).cast("bigint").alias("commit_batch_id"),
                "next_offset",
            )
    if tail.select("batch_id").distinct().count() < n:  # fewer than N slots since the last commit: none is due
        if again is not None:
            store.publish(again, write_id)
            unpublished.published(spark, paths, write_id)
        return
    due = off.position_history(tail, job.commit_every, job.group_id, first_k=first_k, base=base)
    due = due.join(here, "commit_batch_id", "left_semi").select(*HISTORY_COLUMNS)
    store.publish(due if again is None else due.unionByName(again), write_id)
    unpublished.published(spark, paths, write_id)


# ---------------------------------------------------------------- running


def make_batch_function(spark: SparkSession, job: JobSettings, paths: JobPaths, processor: Processor,
                        collapse: bool = False, max_attempts: int = 1) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of an application.

    A processor error is retried up to ``max_attempts`` times within the same
    micro-batch; every write is keyed by the micro-batch id, so a retry
    replaces partial output of the failed attempt. Positions are published
    only after processing succeeded. The decoded rows are kept for all of this,
    with the columns they were read with, so that the input is read and kept once.
    """

    def process(decoded: DataFrame, write_id: str, batch_id: int) -> None:
        bad = decoded.where(F.col("envelope_error").isNotNull()).withColumn("reason", F.col("envelope_error"))
        write_quarantine(bad, paths.quarantine, write_id)
        good = decoded.where(F.col("envelope_error").isNull())
        processor(good, BatchContext(spark, job, paths, write_id, batch_id))

    unpublished = Unpublished()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = with_slot(batch, batch_id).select(*LOG_RECORDS_SCHEMA.fieldNames())
        write_id = write_id_of(batch_id, checkpoint_scope(paths.checkpoint))
        decoded = decode_batch(batch, job.decoder, job.charset, collapse)
        decoded.persist()
        try:
            if decoded.isEmpty():  # asked of the kept rows, as the input would be opened once more
                return
            for attempt in range(1, max(1, max_attempts) + 1):
                try:
                    process(decoded, write_id, batch_id)
                    break
                except Exception:
                    if attempt >= max_attempts:
                        raise
            if job.mode == "direct":
                publish_positions(spark, job, decoded, paths, write_id, unpublished)
        finally:
            decoded.unpersist()

    return on_batch


@dataclass
class JobRun:
    job: JobSettings
    paths: JobPaths
    processor: object
    progress: list | None = None  # Spark's progress reports of the micro-batches run

    def batch_seconds(self) -> list[float]:
        """Wall time of each micro-batch that had input, from Spark's progress reports."""
        return [
            p["durationMs"]["triggerExecution"] / 1000.0
            for p in (self.progress or [])
            if p.get("numInputRows", 0) > 0
        ]

    def output(self, spark: SparkSession) -> DataFrame:
        return self.processor.output(spark, self.paths)

    def positions(self, spark: SparkSession) -> DataFrame:
        return PositionStore(self.paths.positions).current(spark)

    def position_history(self, spark: SparkSession) -> DataFrame:
        return PositionStore(self.paths.positions).history(spark)

    def start_positions(self, spark: SparkSession) -> DataFrame:
        return storage.read_parquet(spark, self.paths.start_positions, START_SCHEMA)

    def stored_positions(self, spark: SparkSession) -> DataFrame:
        """Where the group stands now, as stored positions that another run can start from.

        Partitions without a published position stand where the run started.
        """
        published = self.positions(spark).select("topic", "partition", "next_offset")
        furthest = self.start_positions(spark).unionByName(published).groupBy("topic", "partition").agg(
            F.max("next_offset").cast("string").alias("next_offset")
        )
        return furthest.select(
            F.lit(self.job.group_id).alias("group_id"), "topic", "partition", "next_offset",
            F.current_timestamp().alias("committed_at"), F.lit(0).alias("znode_version"),
        )

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return storage.read_parquet(spark, self.paths.quarantine, QUARANTINE_SCHEMA)

    def ranges(self, spark: SparkSession) -> DataFrame:
        return storage.read_parquet(spark, self.paths.ranges, RANGES_SCHEMA)


def kafka_start(job: JobSettings, commits: DataFrame | None,
                partitions: DataFrame | None) -> tuple[str, list[tuple[str, int, int]]]:
    """``startingOffsets`` of a live start, and the stored positions it comes from.

    In direct mode a group goes on from its stored positions, and starts topics
    that it never committed at the latest offsets. Receiver mode starts at the
    latest offsets. Everything collected has one row per topic or partition.
    """
    if job.mode != "direct" or commits is None:
        return "latest", []
    listed = F.col("topic").isin(list(job.topics))
    mine = commits.where((F.col("group_id") == job.group_id) & listed)
    committed = sorted(r.topic for r in mine.select("topic").distinct().collect())
    stored = off.valid_positions(mine).select("topic", "partition", "next_offset")
    rows = [tuple(r) for r in stored.collect()]
    if not committed:
        return "latest", rows
    known = [] if partitions is None else [tuple(r) for r in partitions.where(listed).select("topic", "partition").collect()]
    return kafka_starting_offsets(committed, rows, known, [t for t in job.topics if t not in committed]), rows


def prepare_kafka_stream(spark: SparkSession, job: JobSettings, source: KafkaSource, commits: DataFrame | None,
                         partitions: DataFrame | None, paths: JobPaths) -> DataFrame:
    """A live stream of the application's topics; slots are the micro-batch ids.

    Spark uses the starting offsets only for a new checkpoint; afterwards the
    checkpoint decides.
    """
    starting, rows = kafka_start(job, commits, partitions)
    spark.createDataFrame(rows, START_SCHEMA).write.mode("overwrite").parquet(paths.start_positions)
    return kafka_stream(spark, source.bootstrap_servers, list(job.topics), starting, source.options)


def prepare_stream(spark: SparkSession, job: JobSettings, log_path: str, commits: DataFrame | None,
                   paths: JobPaths, max_files_per_trigger: int | None = None,
                   last_slot: int | None = None, first_slot: int | None = None) -> DataFrame:
    """The application's input stream, starting from its positions in direct mode."""
    stream = log_stream(spark, log_path, job.topics, max_files_per_trigger=max_files_per_trigger)
    if first_slot is not None:
        stream = stream.where(F.col("batch_id") >= F.lit(int(first_slot)))
    if last_slot is not None:
        stream = stream.where(F.col("batch_id") <= F.lit(int(last_slot)))
    if job.mode == "direct":
        log = spark.read.schema(LOG_RECORDS_SCHEMA).parquet(log_path)
        if first_slot is not None:
            log = log.where(F.col("batch_id") < F.lit(int(first_slot)))
        if commits is None:
            commits = spark.createDataFrame([], "group_id string, topic string, partition int, next_offset string, "
                                                "committed_at timestamp, znode_version int")
        start = bounded_broadcast(persisted_start_positions(spark, job, commits, log, paths)
                                  .withColumnRenamed("next_offset", "_start"))
        stream = stream.join(start, ["topic", "partition"], "left").where(
            F.col("offset") >= F.coalesce(F.col("_start"), F.lit(0))
        ).drop("_start")
    return stream


def run_job(spark: SparkSession, job: JobSettings, log_path: str | KafkaSource, commits: DataFrame | None,
            run_dir: str, processor: Processor | str | None = None, max_files_per_trigger: int | None = None,
            last_slot: int | None = None, collapse: bool | None = None, max_attempts: int = 1,
            partitions: DataFrame | None = None, first_slot: int | None = None) -> JobRun:
    """Runs one application over everything available and returns its run.

    ``log_path`` is an archived log (folder or file) or a :class:`KafkaSource`;
    ``partitions`` (the broker's topic partitions) lets a Kafka start read
    unpositioned partitions of committed topics from their beginning. Calling
    it again with the same ``run_dir`` resumes from the checkpoint and never
    re-applies finished micro-batches. ``processor`` replaces the configured one
    (see :func:`resolve_processor`). Of an archive, ``first_slot`` and
    ``last_slot`` bound what is read; a new group starts at the end of what was
    archived before ``first_slot``.
    """
    paths = JobPaths(run_dir)
    proc = resolve_processor(job, processor)
    if collapse is None:  # counts must not tell apart messages that differ in unreadable bytes only
        own_codec = charsets.canonical_charset(job.charset) not in ("UTF-8", "ISO-8859-1")
        collapse = own_codec and isinstance(proc, CountToCells)
    if isinstance(log_path, KafkaSource):
        stream = prepare_kafka_stream(spark, job, log_path, commits, partitions, paths)
    else:
        stream = prepare_stream(spark, job, log_path, commits, paths, max_files_per_trigger, last_slot, first_slot)
    on_batch = make_batch_function(spark, job, paths, proc, collapse, max_attempts)
    query = run_until_caught_up(stream, on_batch, paths.checkpoint)
    return JobRun(job, paths, proc, [p for p in query.recentProgress])


def start_job(spark: SparkSession, job: JobSettings, log_path: str | KafkaSource, commits: DataFrame | None,
              run_dir: str, processor: Processor | str | None = None, collapse: bool | None = None,
              max_attempts: int = 1, partitions: DataFrame | None = None,
              max_files_per_trigger: int | None = None) -> tuple[JobRun, StreamingQuery]:
    """Starts one application on its trigger interval (``batch_seconds``) and returns
    its run and Spark's query handle; stop it with ``query.stop()``.

    Restarting with the same ``run_dir`` resumes from the checkpoint.
    """
    paths = JobPaths(run_dir)
    proc = resolve_processor(job, processor)
    if collapse is None:  # counts must not tell apart messages that differ in unreadable bytes only
        own_codec = charsets.canonical_charset(job.charset) not in ("UTF-8", "ISO-8859-1")
        collapse = own_codec and isinstance(proc, CountToCells)
    if isinstance(log_path, KafkaSource):
        stream = prepare_kafka_stream(spark, job, log_path, commits, partitions, paths)
    else:
        stream = prepare_stream(spark, job, log_path, commits, paths, max_files_per_trigger)
    on_batch = make_batch_function(spark, job, paths, proc, collapse, max_attempts)
    query = start_stream(stream, on_batch, paths.checkpoint, trigger_seconds=max(int(job.batch_seconds), 1),
                         query_name=None)
    return JobRun(job, paths, proc), query
