"""Plan shapes: no Python where Spark's own functions suffice, one shuffle for counting."""

import pytest

from logweir.operators import counting, decoding, log_health, offsets
from logweir.sources import tables
from logweir.streaming import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def messages(spark):
    # Already-decoded messages, as the operators after the decoder receive them.
    return spark.createDataFrame(
        [(0, "web.access", 0, 1, "/a"), (0, "web.access", 1, 2, "/a"), (1, "web.access", 0, 3, "ann\t20")],
        "batch_id long, topic string, partition int, offset long, message string",
    )


def test_counting_is_one_shuffle_and_no_python(spark):
    plan = plan_of(counting.count_messages(messages(spark)))
    assert plan.count("Exchange") == 1
    assert not any(node in plan for node in PYTHON_NODES)
    cells = plan_of(counting.to_cells(counting.count_messages(messages(spark))))
    assert not any(node in cells for node in PYTHON_NODES)


def test_echoed_lines_alone_need_no_search_for_partitions(spark):
    echoed = jobs.echo_lines(messages(spark))
    assert "Exchange" not in plan_of(echoed.where("kind = 'line'"))
    assert plan_of(echoed.where("kind <> 'line'")).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("build", [
    lambda spark, d: offsets.latest_offsets(tables.log_records(spark, d)),
    lambda spark, d: offsets.batch_offset_ranges(tables.log_records(spark, d)),
    lambda spark, d: offsets.current_positions(tables.offset_commits(spark, d)),
    lambda spark, d: log_health.offset_gaps(tables.log_records(spark, d)),
    lambda spark, d: log_health.batch_volume(tables.log_records(spark, d)),
    lambda spark, d: decoding.wrap_raw_events(decoding.distinct_records(tables.log_records(spark, d))),
])
def test_table_reports_stay_in_spark(spark, sf0001, build):
    plan = plan_of(build(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_decoding_parses_each_payload_once(spark, sf001):
    log = decoding.for_topics(tables.log_records(spark, sf001), ["web.access"])
    plan = plan_of(decoding.with_message(log).where("envelope_error is null"))
    assert plan.count("ArrowEvalPython") == 1


def test_topic_filter_reaches_the_scan(spark, sf001):
    log = decoding.for_topics(tables.log_records(spark, sf001), ["web.access"])
    plan = plan_of(decoding.with_body(log))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,web.access)]" in plan or "In(topic" in plan


def test_validation_splits_rows_in_one_pass(spark, sf001):
    from logweir.operators import log_health as lh

    valid = lh.valid_log_records(tables.log_records(spark, sf001), tables.topic_partitions(spark, sf001))
    plan = plan_of(valid)
    assert plan.count("ArrowEvalPython") == 1
    assert "SortMergeJoin" not in plan
