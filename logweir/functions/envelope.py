"""Decoding of the event envelope carried in log record values.

A payload is one bare Avro datum of the record ``{headers: map<string,string>,
body: bytes}``, with no container header or schema id:

* the map is a run of blocks, each a zig-zag varint item count; a negative
  count is followed by the block's size in bytes and means ``-count`` items;
  a zero count ends the map;
* every key, header value and the body is a zig-zag varint length followed by
  that many bytes;
* bytes after the body are ignored.

A repeated header key keeps its last value. Null, empty, truncated and
negative-length payloads are malformed; the decoder reports why instead of
failing the task, so that callers can quarantine such rows.

The UDFs parse whole Arrow batches with numpy (:mod:`logweir.functions.envelope_batch`)
and fall back to the per-row parser below for batches that path does not take;
everything around them (filters, joins, aggregation) stays in Spark.
The UDFs are marked non-deterministic so the optimizer never copies them into
a pushed-down filter, which would parse every payload twice; filters on other
columns are applied before decoding instead.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweir.functions.envelope_batch import parse_batch
from logweir.session import ship_package

# Reasons a payload is not a well-formed envelope, in the order they can occur.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_NEGATIVE_LENGTH = "negative_length"
REASON_TRUNCATED = "truncated"
REASON_BAD_VARINT = "bad_varint"

EVENT_TYPE = T.StructType(
    [
        T.StructField("headers", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("body", T.BinaryType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

BODY_TYPE = T.StructType(
    [
        T.StructField("body", T.BinaryType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# Avro writes a long as at most ten 7-bit groups.
_MAX_VARINT_BYTES = 10


class MalformedEnvelope(ValueError):
    """Raised by :func:`parse_envelope` with one of the ``REASON_*`` codes."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _read_long(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    acc = 0
    shift = 0
    for _ in range(_MAX_VARINT_BYTES):
        if pos >= end:
            raise MalformedEnvelope(REASON_TRUNCATED)
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7
    raise MalformedEnvelope(REASON_BAD_VARINT)


def _read_bytes(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    """Returns the (start, stop) slice of a length-prefixed field."""
    n, pos = _read_long(buf, pos, end)
    if n < 0:
        raise MalformedEnvelope(REASON_NEGATIVE_LENGTH)
    stop = pos + n
    if stop > end:
        raise MalformedEnvelope(REASON_TRUNCATED)
    return pos, stop


def parse_envelope(buf: bytes | None, with_headers: bool = True) -> tuple[dict | None, bytes]:
    """Parses one envelope; returns ``(headers, body)``.

    With ``with_headers=False`` the map is walked but not materialised and the
    returned headers are ``None``. Raises :class:`MalformedEnvelope`.
    """
    if buf is None:
        raise MalformedEnvelope(REASON_NULL)
    end = len(buf)
    if end == 0:
        raise MalformedEnvelope(REASON_EMPTY)
    headers: dict | None = {} if with_headers else None
    pos = 0
    while True:
        count, pos = _read_long(buf, pos, end)
        if count == 0:
            break
        if count < 0:
            count = -count
            _, pos = _read_long(buf, pos, end)  # block size in bytes, unused
        for _ in range(count):
            k0, k1 = _read_bytes(buf, pos, end)
            v0, v1 = _read_bytes(buf, k1, end)
            pos = v1
            if headers is not None:
                key = buf[k0:k1].decode("utf-8", "replace")
                headers[key] = buf[v0:v1].decode("utf-8", "replace")
    b0, b1 = _read_bytes(buf, pos, end)
    return headers, bytes(buf[b0:b1])


def _decode_events_arrow(values: pa.Array) -> pa.Array:
    parsed = parse_batch(values, True)
    if parsed is not None:
        headers_arr, body_arr, error_arr = parsed
        return pa.StructArray.from_arrays([headers_arr, body_arr, error_arr], names=["headers", "body", "error"])
    return _decode_events_rows(values)


def _decode_events_rows(values: pa.Array) -> pa.Array:
    offsets = [0]
    keys: list = []
    items: list = []
    map_null: list = []
    bodies: list = []
    errors: list = []
    for raw in values.to_pylist():
        try:
            headers, body = parse_envelope(raw, True)
        except MalformedEnvelope as bad:
            offsets.append(offsets[-1])
            map_null.append(True)
            bodies.append(None)
            errors.append(bad.reason)
            continue
        keys.extend(headers.keys())
        items.extend(headers.values())
        offsets.append(offsets[-1] + len(headers))
        map_null.append(False)
        bodies.append(body)
        errors.append(None)
    headers_arr = pa.MapArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.array(keys, pa.string()),
        pa.array(items, pa.string()),
        mask=pa.array(map_null, pa.bool_()),
    )
    return pa.StructArray.from_arrays(
        [headers_arr, pa.array(bodies, pa.binary()), pa.array(errors, pa.string())],
        names=["headers", "body", "error"],
    )


def _decode_bodies_arrow(values: pa.Array) -> pa.Array:
    parsed = parse_batch(values, False)
    if parsed is not None:
        _, body_arr, error_arr = parsed
        return pa.StructArray.from_arrays([body_arr, error_arr], names=["body", "error"])
    return _decode_bodies_rows(values)


def _decode_bodies_rows(values: pa.Array) -> pa.Array:
    bodies: list = []
    errors: list = []
    for raw in values.to_pylist():
        try:
            _, body = parse_envelope(raw, False)
        except MalformedEnvelope as bad:
            bodies.append(None)
            errors.append(bad.reason)
            continue
        bodies.append(body)
        errors.append(None)
    return pa.StructArray.from_arrays(
        [pa.array(bodies, pa.binary()), pa.array(errors, pa.string())],
        names=["body", "error"],
    )


# Avro schema of the envelope, for Spark's own Avro reader where it is installed.
ENVELOPE_AVRO_SCHEMA = (
    '{"type": "record", "name": "Event", "fields": ['
    '{"name": "headers", "type": {"type": "map", "values": "string"}}, {"name": "body", "type": "bytes"}]}'
)

_event_udf = None
_body_udf = None
_jvm_avro: dict[str, bool] = {}


def jvm_avro_available() -> bool:
    """Whether Spark's Avro connector can decode here; probed once per application."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    app = spark.sparkContext.applicationId
    if app not in _jvm_avro:
        try:
            from pyspark.sql.avro.functions import from_avro

            probe = spark.createDataFrame([(bytes.fromhex("00046869"),)], "v binary")
            row = probe.select(from_avro("v", ENVELOPE_AVRO_SCHEMA, {"mode": "PERMISSIVE"}).alias("e")).first()
            _jvm_avro[app] = row.e is not None and bytes(row.e.body) == b"hi"
        except Exception:
            _jvm_avro[app] = False
    return _jvm_avro[app]


def _python_event(col: Column) -> Column:
    global _event_udf
    ship_package()
    if _event_udf is None:
        _event_udf = F.arrow_udf(EVENT_TYPE)(_decode_events_arrow).asNondeterministic()
    return _event_udf(col)


def _python_body(col: Column) -> Column:
    global _body_udf
    ship_package()
    if _body_udf is None:
        _body_udf = F.arrow_udf(BODY_TYPE)(_decode_bodies_arrow).asNondeterministic()
    return _body_udf(col)


def _spark_avro(col: Column) -> Column:
    from pyspark.sql.avro.functions import from_avro

    return from_avro(col, ENVELOPE_AVRO_SCHEMA, {"mode": "PERMISSIVE"})


def _with_jvm_first(col: Column, fields: list[str], python, jvm_decode=_spark_avro) -> Column:
    """Decodes in the JVM; only rows Spark's Avro reader rejects (malformed, or a
    repeated header key) reach the Python parser, which gives reasons and the
    last value of a repeated key."""
    jvm = jvm_decode(col)
    rest = python(F.when(jvm.isNull(), col))
    ok = jvm.isNotNull()
    parts = [F.when(ok, jvm.getField(f)).otherwise(rest.getField(f)).alias(f) for f in fields]
    return F.struct(*parts, F.when(ok, F.lit(None).cast("string")).otherwise(rest.getField("error")).alias("error"))


def decode_event(value: Column | str) -> Column:
    """``struct<headers map<string,string>, body binary, error string>``.

    ``error`` is null for a well-formed envelope, else the reason code; headers
    and body are then null.
    """
    col = F.col(value) if isinstance(value, str) else value
    if jvm_avro_available():
        return _with_jvm_first(col, ["headers", "body"], _python_event)
    return _python_event(col)


def decode_body(value: Column | str) -> Column:
    """``struct<body binary, error string>``; cheaper when headers are not needed."""
    col = F.col(value) if isinstance(value, str) else value
    if jvm_avro_available():
        return _with_jvm_first(col, ["body"], _python_body)
    return _python_body(col)
