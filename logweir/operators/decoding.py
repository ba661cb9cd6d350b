"""Envelope decoding over whole tables or streams.

Every function takes and returns DataFrames. The parse itself is the Arrow UDF
in :mod:`logweir.functions.envelope`; counting, grouping and joining around it
stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import charsets
from logweir.functions.envelope import decode_body, decode_event
from logweir.operators.joins import spread_for_python

# Topics whose values carry an event envelope, and the one carrying bare payloads.
ENVELOPE_TOPICS = ("web.access", "search.query", "crm.student", "app.error")
RAW_TOPICS = ("raw.metrics",)

RECORD_KEY = ["topic", "partition", "offset"]


def for_topics(log: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Rows of the given topics; the predicate reaches the Parquet scan."""
    return log.where(F.col("topic").isin(list(topics)))


def distinct_records(log: DataFrame, *extra: str) -> DataFrame:
    """One row per record (topic, partition, offset), whatever its deliveries.

    Repeated deliveries carry the same payload, so any of them stands for the
    record. The shuffle is keyed on the offset too, so a hot partition spreads
    over all reducers.
    """
    cols = RECORD_KEY + [c for c in ("value",) + extra if c not in RECORD_KEY]
    return log.select(*cols).dropDuplicates(RECORD_KEY)


def counted_once(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """One row per record with ``columns``, whatever its deliveries.

    For reports: decode first, so that the few figures they need are shuffled to
    drop the repeats, and not the payloads. Filter by content afterwards, as
    deliveries of a record may differ.
    """
    return deliveries.select(*RECORD_KEY, *columns).dropDuplicates(RECORD_KEY)


def first_deliveries(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per record: ``batch_id`` and ``columns`` of its delivery with the smallest ``batch_id``.

    A later delivery can be sound where the first was not, so filter by content
    afterwards. Pass few columns, as they are shuffled.
    """
    first = F.min_by(F.struct("batch_id", *columns), "batch_id").alias("first")
    return rows.groupBy(*RECORD_KEY).agg(first).select(*RECORD_KEY, "first.*")


def with_event(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``headers``, ``body`` and ``envelope_error`` (null when well-formed)."""
    return (
        spread_for_python(df).withColumn("_event", decode_event(value))
        .withColumn("headers", F.col("_event.headers"))
        .withColumn("body", F.col("_event.body"))
        .withColumn("envelope_error", F.col("_event.error"))
        .drop("_event")
    )


def with_body(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``body`` and ``envelope_error`` without building header maps."""
    return (
        spread_for_python(df).withColumn("_event", decode_body(value))
        .withColumn("body", F.col("_event.body"))
        .withColumn("envelope_error", F.col("_event.error"))
        .drop("_event")
    )


def with_message(df: DataFrame, charset: str | None = charsets.DEFAULT_CHARSET) -> DataFrame:
    """Adds ``message``: the decoded body text, null for malformed envelopes."""
    if "body" not in df.columns:
        df = with_body(df)
    return df.withColumn("message", charsets.decode_text("body", charset))


def decode_events(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, headers, body, ok`` for each record."""
    return with_event(records).select(
        *RECORD_KEY, "headers", "body", F.col("envelope_error").isNull().alias("ok")
    )


def decode_messages(records: DataFrame, charset: str | None = charsets.DEFAULT_CHARSET) -> DataFrame:
    """``topic, partition, offset, message``; malformed envelopes give a null message."""
    return with_message(records, charset).select(*RECORD_KEY, "message")


def wrap_raw_events(records: DataFrame) -> DataFrame:
    """Gives bare payloads the event shape: empty headers, body unchanged."""
    empty = F.create_map().cast("map<string,string>")
    return records.select(*RECORD_KEY, empty.alias("headers"), F.col("value").alias("body"))


def select_messages(deliveries: DataFrame, charset: str | None = charsets.DEFAULT_CHARSET) -> DataFrame:
    """The message of every well-formed delivery, duplicates kept."""
    return (
        with_message(deliveries, charset)
        .where(F.col("envelope_error").isNull())
        .select("message")
    )


def malformed_envelopes(deliveries: DataFrame) -> DataFrame:
    """Records whose payload is not an envelope, with the first problem found."""
    is_bad = F.col("envelope_error").isNotNull()
    found = counted_once(with_body(deliveries), F.when(is_bad, F.col("value")).alias("value"), F.col("envelope_error").alias("reason"))
    return found.where(F.col("reason").isNotNull())


def header_key_stats(events: DataFrame) -> DataFrame:
    """Per topic and header key: records having it and distinct values it takes."""
    return (
        counted_once(events, "headers", "envelope_error")
        .where(F.col("envelope_error").isNull())
        .select("topic", F.explode("headers").alias("header_key", "header_value"))
        .groupBy("topic", "header_key")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("header_value").alias("n_distinct_values"),
        )
    )


def host_volume(events: DataFrame) -> DataFrame:
    """Records and body bytes per topic and ``host`` header (exact case)."""
    host = F.when(F.col("envelope_error").isNull(), F.col("headers").getItem("host"))
    return (
        counted_once(events, host.alias("host"), F.coalesce(F.octet_length("body"), F.lit(0)).alias("n"))
        .groupBy("topic", "host")
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("n").cast("bigint").alias("body_bytes"))
    )


def replacement_char_counts(bodies: DataFrame, charset_names: Iterable[str]) -> DataFrame:
    """Per topic and charset: records, bodies that are not clean text, empty bodies.

    One scan computes every charset's flags; the result is unpivoted afterwards.
    """
    names = list(charset_names)
    flags = [
        (~charsets.is_clean_text("body", cs)).cast("int").alias(f"_bad{i}") for i, cs in enumerate(names)
    ]
    per_topic = counted_once(
        bodies, "envelope_error", (F.octet_length("body") == 0).cast("int").alias("_empty"), *flags
    ).where(F.col("envelope_error").isNull()).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("_empty").alias("n_empty"),
        *[F.sum(f"_bad{i}").alias(f"_bad{i}") for i in range(len(names))],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(cs).alias("charset"), F.col(f"_bad{i}").alias("n_bad"))
                for i, cs in enumerate(names)
            ]
        )
    ).alias("s")
    return per_topic.select("topic", "n_records", "n_empty", stacked).select(
        "topic",
        "s.charset",
        "n_records",
        F.col("s.n_bad").cast("bigint").alias("n_bad"),
        F.col("n_empty").cast("bigint").alias("n_empty"),
    )


def payload_lengths(deliveries: DataFrame, raw_topics: Iterable[str] = RAW_TOPICS) -> DataFrame:
    """``topic, length``: body bytes of well-formed envelopes, value bytes of raw
    topics; malformed and null payloads are left out."""
    raw = list(raw_topics)
    is_raw = F.col("topic").isin(raw)
    decoded = with_body(deliveries.withColumn("_env", F.when(~is_raw, F.col("value"))), "_env")
    length = F.when(is_raw, F.octet_length("value")).otherwise(
        F.when(F.col("envelope_error").isNull(), F.octet_length("body"))
    )
    return counted_once(decoded, length.cast("bigint").alias("length")).where(F.col("length").isNotNull())


def body_length_stats(lengths: DataFrame) -> DataFrame:
    return lengths.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("length").alias("min_bytes"),
        F.max("length").alias("max_bytes"),
        F.sum("length").cast("bigint").alias("total_bytes"),
        (F.sum("length") / F.count(F.lit(1))).cast("double").alias("avg_bytes"),
        F.sum((F.col("length") == 0).cast("bigint")).alias("n_empty"),
    )


def approx_length_quantiles(lengths: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and tail lengths per topic; rank error is at most 1/accuracy of n."""
    q = F.percentile_approx("length", [0.5, 0.95, 0.99], accuracy)
    return lengths.groupBy("topic").agg(F.count(F.lit(1)).alias("n_records"), q.alias("q")).select(
        "topic",
        "n_records",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def decode_text_by_row(body: Column, charset: Column) -> Column:
    """Decodes ``body`` in each row's own charset name (null means UTF-8).

    UTF-8 and Latin-1 rows stay in Spark; only rows in other charsets reach the
    Python codec, which receives null for the rest.
    """
    cs = F.upper(F.trim(F.coalesce(charset, F.lit(charsets.DEFAULT_CHARSET))))
    utf8 = cs.isin("UTF-8", "UTF8")
    latin1 = cs.isin("ISO-8859-1", "LATIN1", "ISO8859-1")
    other = charsets.decode_text_with_charset_column(F.when(~utf8 & ~latin1, body), cs)
    return (
        F.when(body.isNull(), F.lit(None).cast("string"))
        .when(utf8, F.make_valid_utf8(body.cast("string")))
        .when(latin1, F.decode(body, "ISO-8859-1"))
        .otherwise(other)
    )
