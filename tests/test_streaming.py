"""Stream behaviour on small archives built by the tests, one file per slot.

The records below are made up for the tests.
"""

import datetime as dt
import glob
import importlib
import os
import threading
import time
from dataclasses import replace

import pytest
from logweir.sources.tables import LOG_RECORDS_SCHEMA
from logweir.streaming import jobs
from logweir.streaming.runner import process_batches, resolve_callable
from logweir.streaming.source import log_stream

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def envelope(body: bytes, headers=None) -> bytes:
    def varint(n):
        n = (n << 1) ^ (n >> 63)
        out = bytearray()
        while n >= 0x80:
            out.append((n & 0x7F) | 0x80)
            n >>= 7
        out.append(n)
        return bytes(out)

    out = bytearray()
    if headers:
        out += varint(len(headers))
        for k, v in headers.items():
            out += varint(len(k.encode())) + k.encode() + varint(len(v.encode())) + v.encode()
    out += varint(0)
    out += varint(len(body)) + body
    return bytes(out)


def write_archive(spark, folder, slots, first=0):
    """``slots`` maps slot -> list of (topic, partition, offset, message or raw bytes).

    Files get rising modification times from ``first`` on, as an archive landed
    slot after slot would.
    """
    os.makedirs(folder, exist_ok=True)
    for i, (slot, rows) in enumerate(sorted(slots.items()), start=first):
        data = [
            (None, envelope(m.encode()) if isinstance(m, str) else m, t, p, o, T0, 0, slot)
            for t, p, o, m in rows
        ]
        path = os.path.join(folder, f"batch_id={slot}")
        spark.createDataFrame(data, LOG_RECORDS_SCHEMA).drop("batch_id").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (time.time() + i, 1_700_000_000 + i))


CALLS = []

COMMITS_SCHEMA = (
    "group_id string, topic string, partition int, next_offset string, committed_at timestamp, znode_version int"
)


def from_start(spark):
    """Group ``g`` has committed topic ``t`` at offset 0 of partition 0 only."""
    return spark.createDataFrame([("g", "t", 0, "0", T0, 1)], COMMITS_SCHEMA)


def record_call(batch, batch_id):
    CALLS.append((batch_id, sorted(r.batch_id for r in batch.select("batch_id").distinct().collect()),
                  batch.count()))


def test_process_batches_in_order_by_dotted_name(spark, scratch):
    slots = {0: [("t", 0, 0, "a")], 3: [("t", 0, 1, "b"), ("t", 0, 2, "c")], 7: [("t", 1, 0, "d")]}
    write_archive(spark, os.path.join(scratch, "log"), slots)
    calls = importlib.import_module("test_streaming").CALLS
    calls.clear()
    stream = log_stream(spark, os.path.join(scratch, "log"), max_files_per_trigger=1)
    process_batches(stream, "test_streaming.record_call", os.path.join(scratch, "ck"))
    assert [c[1] for c in calls] == [[0], [3], [7]]
    assert [c[2] for c in calls] == [1, 2, 1]
    assert [c[0] for c in calls] == sorted(c[0] for c in calls)


def test_resolve_callable_instantiates_classes():
    fn = resolve_callable("logweir.streaming.jobs.CountToCells")
    assert isinstance(fn, jobs.CountToCells)
    with pytest.raises(ValueError):
        resolve_callable("nodots")


def test_echo_markers_pair_up(spark):
    rows = spark.createDataFrame([(0, "t", p, o, f"line {o}\nnext") for p in (0, 1) for o in range(3)],
                                 "batch_id long, topic string, partition int, offset long, message string")
    out = jobs.echo_lines(rows).collect()
    kinds = [r.kind for r in out]
    assert kinds.count("start") == kinds.count("end") == 2
    assert sorted(r.line for r in out if r.kind == "line")[0] == "process: line 0\nnext"


class FailOnce:
    """Counts like the real processor but raises in its first run, after a partial write."""

    def __init__(self, marker):
        self.inner = jobs.CountToCells()
        self.marker = marker

    def __call__(self, good, ctx):
        if not os.path.exists(self.marker):
            open(self.marker, "w").close()
            self.inner(good.limit(1), ctx)
            raise RuntimeError("processor failed")
        self.inner(good, ctx)

    def output(self, spark, paths):
        return self.inner.output(spark, paths)


def written(folder):
    found = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as lines:
            found[name] = lines.read()
    return found
