"""What producers and visitors do: silent agents, failing hosts, trending searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.queries import normalized_query
from logweir.functions.slots import hour_no, seconds_between
from logweir.operators import decoding as dec
from logweir.sources import tables

SILENCE_MINUTES = 30
RATE_MINUTES = 10
WINDOWS_BEFORE = 6
TOP_QUERIES = 100
REQUEST_TOPIC, ERROR_TOPIC, QUERY_TOPIC = "web.access", "app.error", "search.query"


def _period(ts, minutes: int):
    """Number of the ``minutes`` long UTC period that ``ts`` falls in."""
    return F.floor(F.unix_micros(ts) / F.lit(minutes * 60_000_000))


def agent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of over half an hour in which a producing agent (the record key) sent nothing.

    Agents that never came back are silent until the newest record. Two records
    in the same half hour can't be that far apart, so each agent's records are
    first reduced to the ends of each half hour; only those are put in order.
    """
    log = tables.log_records(spark, data_dir).where("key is not null and timestamp_type != -1")
    agent = F.make_valid_utf8(F.col("key").cast("string"))
    spans = log.groupBy(agent.alias("agent"), _period(F.col("timestamp"), SILENCE_MINUTES).alias("period")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    newest = log.agg(F.max("timestamp")).scalar()
    following = F.lead("first").over(Window.partitionBy("agent").orderBy("period"))
    gaps = spans.select("agent", F.col("last").alias("silent_from"), following.alias("next"))
    gaps = gaps.select(
        "agent", "silent_from", F.coalesce("next", newest).alias("silent_until"), F.col("next").isNotNull().alias("back")
    )
    silent_s = seconds_between(F.col("silent_until"), F.col("silent_from"))
    return gaps.select("agent", "silent_from", "silent_until", silent_s.alias("silent_s"), "back").where(
        F.col("silent_s") > SILENCE_MINUTES * 60
    )


def host_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors per page request of each host and ten minutes, next to its previous hour.

    A host whose ratio jumps above the one before has started to fail.
    """
    log = dec.for_topics(tables.log_records(spark, data_dir), [REQUEST_TOPIC, ERROR_TOPIC])
    host = F.when(F.col("envelope_error").isNull(), F.col("headers").getItem("host"))
    sent = dec.with_event(log).withColumn("host", host)
    records = dec.first_deliveries(sent, "timestamp", "timestamp_type", "host").where(
        "host is not null and timestamp_type != -1"
    )
    counts = records.groupBy(_period(F.col("timestamp"), RATE_MINUTES).alias("period"), "host").agg(
        F.count_if(F.col("topic") == REQUEST_TOPIC).alias("n_requests"),
        F.count_if(F.col("topic") == ERROR_TOPIC).alias("n_errors"),
    )
    before = Window.partitionBy("host").orderBy("period").rangeBetween(-WINDOWS_BEFORE, -1)
    return counts.select(
        F.timestamp_seconds(F.col("period") * RATE_MINUTES * 60).alias("window_start"),
        "host",
        "n_requests",
        "n_errors",
        F.try_divide("n_errors", "n_requests").alias("error_ratio"),
        F.try_divide(F.sum("n_errors").over(before), F.sum("n_requests").over(before)).alias("ratio_before"),
    )


def trending_queries(spark: SparkSession, data_dir: str, top: int = TOP_QUERIES) -> DataFrame:
    """The searches that gained most on the hour before, for each hour of arrival.

    Spellings that differ in encoding, letter case, character width or spacing
    count as one query. Equal bodies are counted before they are normalised, so
    Python sees each only once per hour.
    """
    log = dec.for_topics(tables.log_records(spark, data_dir), [QUERY_TOPIC])
    bodies = dec.with_body(log).withColumn("body", F.when(F.col("envelope_error").isNull(), F.col("body")))
    hour = hour_no(F.col("batch_id")).alias("hour_no")
    typed = dec.first_deliveries(bodies, "body").where("body is not null").groupBy(hour, "body").agg(F.count(F.lit(1)).alias("n"))
    queries = typed.select("hour_no", normalized_query("body").alias("query"), "n").where("query is not null")
    # Each count stands in its own hour and, as the count before, in the next one.
    both = F.explode(F.array(
        F.struct("hour_no", "n", F.lit(0).cast("bigint").alias("n_before")),
        F.struct((F.col("hour_no") + 1).alias("hour_no"), F.lit(0).cast("bigint").alias("n"), F.col("n").alias("n_before")),
    ))
    hourly = queries.select("query", both.alias("c")).groupBy("c.hour_no", "query").agg(
        F.sum("c.n").alias("n"), F.sum("c.n_before").alias("n_before")
    )
    gains = hourly.where("hour_no >= 1 and n > 0").withColumn("gain", F.col("n") - F.col("n_before"))
    order = Window.partitionBy("hour_no").orderBy(F.desc("gain"), F.desc("n"), "query")
    ranked = gains.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("hour_no", "rank", "query", "n", "n_before", "gain")


# Reference SQL (DuckDB, tables as views under their names) for the report that
# needs no payload decoding.

AGENT_OUTAGES_SQL = """
WITH sent AS (
  SELECT DISTINCT decode(key) AS agent, CAST("timestamp" AS TIMESTAMP) AS ts
  FROM log_records WHERE key IS NOT NULL AND timestamp_type <> -1
), gaps AS (
  SELECT agent, ts, lead(ts) OVER (PARTITION BY agent ORDER BY ts) AS following, max(ts) OVER () AS newest FROM sent
)
SELECT agent, ts AS silent_from, coalesce(following, newest) AS silent_until,
       (epoch_us(coalesce(following, newest)) - epoch_us(ts)) / 1e6 AS silent_s, following IS NOT NULL AS back
FROM gaps WHERE coalesce(following, newest) - ts > INTERVAL 30 MINUTE
"""
