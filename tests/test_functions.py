"""Column functions and option builders on small made-up inputs."""

import json

import pytest
from logweir.functions.positions import parse_position
from logweir.functions.topics import parse_topic_list, split_topic_list
from logweir.streaming.source import KAFKA_EARLIEST, kafka_options, starting_offsets_json


def test_topic_lists(spark):
    typed = [" app.error, app.error ", "web.access, app.error,", "a, b,,A,b", "", " , "]
    df = spark.createDataFrame([(t,) for t in typed], "t string")
    got = [r.x for r in df.select(split_topic_list("t").alias("x")).collect()]
    assert got == [["app.error"], ["web.access", "app.error"], ["a", "b", "A"], [], []]
    assert [parse_topic_list(t) for t in typed] == got


def test_positions_text(spark):
    texts = ["154422491", " 154423540\n", "", "null", "-1", None, "1e3", "+5", "99999999999999999999", "\t7\t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_position("t").alias("p")).collect()]
    assert got == [154422491, 154423540, None, None, None, None, None, None, None, 7]


def test_kafka_options_pass_through_overrides():
    opts = kafka_options("broker:9092", " a, b,a", extra={"kafka.group.id": "g", "startingOffsets": "latest"})
    assert opts["subscribe"] == "a,b"
    assert opts["startingOffsets"] == "latest"
    assert opts["kafka.group.id"] == "g"


def test_starting_offsets_json():
    text = starting_offsets_json([("t", 0, 23), ("t", 1, KAFKA_EARLIEST), ("u", 0, 5)])
    assert json.loads(text) == {"t": {"0": 23, "1": -2}, "u": {"0": 5}}


def test_kafka_start_reads_unpositioned_partitions_from_beginning():
    from logweir.streaming.source import kafka_starting_offsets

    text = kafka_starting_offsets(["t"], [("t", 0, 40), ("u", 0, 9)], [("t", 0), ("t", 1), ("u", 0)])
    assert json.loads(text) == {"t": {"0": 40, "1": -2}}


def test_kafka_start_names_fresh_topics_at_latest():
    from logweir.streaming.source import kafka_starting_offsets

    text = kafka_starting_offsets(["t"], [("t", 0, 40)], [("t", 0), ("n", 0), ("n", 1)], fresh=["n"])
    assert json.loads(text) == {"t": {"0": 40}, "n": {"0": -1, "1": -1}}
