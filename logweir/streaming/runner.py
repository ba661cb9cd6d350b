"""Running streaming queries and calling user code per micro-batch."""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.streaming.source import with_slot

BatchFunction = Callable[[DataFrame, int], None]


def named_object(name: str):
    """What a dotted path such as ``pkg.module.name`` names."""
    module_name, _, attr = str(name).rpartition(".")
    if not module_name:
        raise ValueError(f"not a dotted name: {name!r}")
    return getattr(importlib.import_module(module_name), attr)


def resolve_callable(fn: Callable | str) -> Callable:
    """A callable, or one named by a dotted path.

    A named class is instantiated with no arguments, like a configured
    processor class.
    """
    if callable(fn):
        return fn
    obj = named_object(fn)
    if isinstance(obj, type):
        obj = obj()
    if not callable(obj):
        raise TypeError(f"{fn!r} is not callable")
    return obj


def start_stream(
    stream: DataFrame,
    on_batch: BatchFunction,
    checkpoint_location: str,
    trigger_seconds: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Starts ``on_batch`` on each micro-batch of ``stream``.

    With ``trigger_seconds`` the query runs on a fixed processing-time interval
    until stopped; without it, it processes what is available now and ends,
    which is how an archive is replayed or a backlog drained.
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_location)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(
    stream: DataFrame, on_batch: BatchFunction, checkpoint_location: str, query_name: str | None = None
) -> StreamingQuery:
    """Processes everything available, then returns the finished query; raises if a batch failed."""
    query = start_stream(stream, on_batch, checkpoint_location, None, query_name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def process_batches(
    stream: DataFrame,
    fn: BatchFunction | str,
    checkpoint_location: str,
    trigger_seconds: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Calls ``fn(batch, batch_id)`` once per non-empty micro-batch, in order.

    ``fn`` may be a callable or a dotted name. Idle triggers produce no call.
    After a failure, restarting on the same checkpoint replays the unfinished
    micro-batch with the same id and rows, so ``fn`` should write idempotently
    (for example by overwriting partitions keyed by the batch id).
    """
    user_fn = resolve_callable(fn)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        user_fn(with_slot(batch, batch_id), batch_id)

    query = start_stream(stream, on_batch, checkpoint_location, trigger_seconds, query_name)
    if not trigger_seconds:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
