"""The compact archive: same rows, an index that lets reads skip files, and later additions."""

import os

from comparison import normalized_rows
from pyspark.sql import functions as F

from logweir.plans import positions, retention
from logweir.sinks.archive import CompactArchive
from logweir.sources import tables
from logweir.streaming.source import log_stream

END = "topic string, partition int, next_offset bigint"


def same_rows(a, b):
    assert normalized_rows(a.select(*b.columns).collect()) == normalized_rows(b.collect())


def data_files(df):
    return [f for f in df.inputFiles() if "/files/" in f]


def test_holds_every_row_and_reads_from_positions(spark, sf001, scratch):
    log = tables.log_records(spark, sf001)
    retention.compact_archive(spark, sf001, scratch)
    archive = CompactArchive(scratch)
    same_rows(archive.read(spark), log)
    same_rows(positions.read_from_offsets(spark, sf001, archive=scratch), positions.read_from_offsets(spark, sf001))


def test_a_start_near_the_end_opens_few_files(spark, sf001, scratch):
    log = tables.log_records(spark, sf001).where("topic = 'web.access'")
    archive = CompactArchive(scratch)
    archive.update(log, file_bytes=50_000)
    last = archive.hours(spark).groupBy("topic", "partition").agg(F.max("last_offset").alias("next_offset"))
    near_end = archive.read_from(last, "web.access")
    assert len(data_files(near_end)) < len(data_files(archive.read(spark))) / 3
    assert near_end.select("partition", "offset").distinct().count() == last.count()
    beyond = archive.read_from(last.withColumn("next_offset", F.col("next_offset") + 1))
    assert beyond.count() == 0 and data_files(beyond) == []


def test_only_changed_hours_are_written_again(spark, sf001, scratch):
    log = tables.log_records(spark, sf001)
    archive = CompactArchive(scratch)
    archive.update(log.where("batch_id < 1000"))
    before = {r.file for r in archive.index(spark).collect() if r.hour_no < 2}
    archive.update(log)
    index = archive.index(spark).collect()
    assert before == {r.file for r in index if r.hour_no < 2}
    same_rows(archive.read(spark), log)
    archive.update(log)
    assert archive.index(spark).collect() == index
    assert sorted(os.listdir(os.path.join(scratch, "index"))) == ["version=1", "version=2"]


def test_an_unfinished_version_is_not_read(spark, sf0001, scratch):
    log = tables.log_records(spark, sf0001)
    archive = CompactArchive(scratch)
    archive.update(log.where("batch_id < 1000"))
    os.makedirs(os.path.join(scratch, "index", "version=2"))  # as left by a job that died
    same_rows(archive.read(spark), log.where("batch_id < 1000"))
    archive.update(log)
    same_rows(archive.read(spark), log)


def test_streams_form_the_same_slots(spark, sf0001, scratch):
    archive = CompactArchive(scratch)
    log = tables.log_records(spark, sf0001)
    archive.update(log)
    seen = os.path.join(scratch, "seen")
    stream = log_stream(spark, os.path.join(archive.files_path, "version=1"), ["web.access"])
    writer = stream.writeStream.format("parquet").option("checkpointLocation", seen + "_checkpoint").trigger(availableNow=True)
    writer.start(seen).awaitTermination()
    slots = log.where("topic = 'web.access'").groupBy("batch_id").count()
    same_rows(spark.read.parquet(seen).groupBy("batch_id").count(), slots)


def test_payloads_that_compress_well_are_written_by_many_tasks(spark, scratch):
    payload = F.repeat(F.lit("made up "), 1000).cast("binary")
    log = spark.range(2000).select(
        F.lit(None).cast("binary").alias("key"), payload.alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.lit(0).cast("bigint").alias("batch_id"),
    )
    log.write.parquet(os.path.join(scratch, "log"))
    archive = CompactArchive(os.path.join(scratch, "compact"))
    archive.update(spark.read.schema(tables.LOG_RECORDS_SCHEMA).parquet(os.path.join(scratch, "log")), file_bytes=2 << 20)
    files = archive.index(spark).collect()
    assert len(files) >= 6 and max(f.n_bytes for f in files) < 4 << 20
    assert sum(f.n_rows for f in files) == 2000


def test_tasks_get_as_many_bytes_whatever_the_size_of_rows(spark, scratch):
    def topic(name, n, length):
        return spark.range(n).select(
            F.lit(None).cast("binary").alias("key"), F.repeat(F.lit("x"), length).cast("binary").alias("value"), F.lit(name).alias("topic"),
            (F.col("id") % 2).cast("int").alias("partition"), F.col("id").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"),
            F.lit(0).alias("timestamp_type"), F.lit(0).cast("bigint").alias("batch_id"),
        )

    nowhere = topic("small", 1, 5).withColumn("partition", F.lit(None).cast("int")).withColumn("offset", F.lit(None).cast("bigint"))
    topic("large", 500, 8000).unionByName(topic("small", 20_000, 10)).unionByName(nowhere).write.parquet(os.path.join(scratch, "log"))
    log = spark.read.schema(tables.LOG_RECORDS_SCHEMA).parquet(os.path.join(scratch, "log"))
    archive = CompactArchive(os.path.join(scratch, "compact"))
    archive.update(log, file_bytes=1 << 20)
    files = archive.index(spark).groupBy("topic", "file").agg(F.sum("n_bytes").alias("n_bytes")).collect()
    assert max(f.n_bytes for f in files) < 1.5 * (1 << 20) and len(files) <= 10
    same_rows(archive.read(spark), log)


def test_no_rows(spark, scratch):
    archive = CompactArchive(scratch)
    archive.update(spark.createDataFrame([], tables.LOG_RECORDS_SCHEMA))
    assert archive.read(spark).count() == 0
    assert archive.read_from(spark.createDataFrame([("t", 0, 3)], END)).count() == 0
