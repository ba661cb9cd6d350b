"""Envelope decoding on fixed byte vectors, in Python and in Spark."""

import pytest
from pyspark.sql import functions as F

from logweir.functions.envelope import MalformedEnvelope, decode_event, parse_envelope

# (payload hex, headers, body) for well-formed envelopes.
GOOD = [
    ("0000", {}, b""),
    ("00046869", {}, b"hi"),
    ("0208686f737404683100046869", {"host": "h1"}, b"hi"),
    ("0202610231020262023200046869", {"a": "1", "b": "2"}, b"hi"),
    ("01080261023100046869", {"a": "1"}, b"hi"),
    ("04026b0261026b026200046869", {"k": "b"}, b"hi"),
    ("00046869ffff", {}, b"hi"),
    ("008001" + "78" * 64, {}, b"x" * 64),
]

# (payload hex or None, reason) for malformed payloads.
BAD = [
    ("000a6869", "truncated"),
    ("0001", "negative_length"),
    ("", "empty"),
    (None, "null"),
    ("02", "truncated"),
    ("0203", "negative_length"),
    ("ff", "truncated"),
]


@pytest.mark.parametrize("hexdata,headers,body", GOOD)
def test_parse_good(hexdata, headers, body):
    got_headers, got_body = parse_envelope(bytes.fromhex(hexdata))
    assert got_headers == headers
    assert got_body == body


@pytest.mark.parametrize("hexdata,reason", BAD)
def test_parse_bad(hexdata, reason):
    with pytest.raises(MalformedEnvelope) as err:
        parse_envelope(None if hexdata is None else bytes.fromhex(hexdata))
    assert err.value.reason == reason


def test_three_byte_length():
    body = b"y" * 33047
    n = len(body) << 1
    length = bytearray()
    while n >= 0x80:
        length.append((n & 0x7F) | 0x80)
        n >>= 7
    length.append(n)
    assert len(length) == 3
    _, got = parse_envelope(b"\x00" + bytes(length) + body)
    assert got == body


def test_spark_matches_python(spark):
    rows = [(bytes.fromhex(h),) for h, _, _ in GOOD] + [
        (None if h is None else bytes.fromhex(h),) for h, _ in BAD
    ]
    df = spark.createDataFrame(rows, "value binary").select(decode_event("value").alias("e"))
    got = [(r.e.headers, None if r.e.body is None else bytes(r.e.body), r.e.error) for r in df.collect()]
    expected = [(h, b, None) for _, h, b in GOOD] + [(None, None, reason) for _, reason in BAD]
    assert got == expected


def test_body_only_decoder_agrees(spark):
    from logweir.functions.envelope import decode_body

    rows = [(bytes.fromhex(h),) for h, _, _ in GOOD] + [(bytes.fromhex("000a6869"),)]
    df = spark.createDataFrame(rows, "value binary")
    a = df.select(decode_body("value").alias("b")).select("b.body", "b.error").collect()
    b = df.select(decode_event("value").alias("e")).select("e.body", "e.error").collect()
    assert a == b
    assert df.select(F.lit(1)).count() == len(rows)


def test_jvm_first_merge_sends_rejected_rows_to_python(spark):
    from logweir.functions.envelope import _python_event, _with_jvm_first

    def stand_in(col):
        # Accepts well-formed envelopes with at most one header, as a strict reader might.
        parsed = _python_event(col)
        return F.when(parsed.getField("error").isNull() & (F.size(parsed.getField("headers")) <= 1),
                      F.struct(parsed.getField("headers").alias("headers"), parsed.getField("body").alias("body")))

    rows = [(bytes.fromhex(h),) for h, _, _ in GOOD] + [(bytes.fromhex("000a6869"),), (None,)]
    df = spark.createDataFrame(rows, "value binary")
    merged = df.select(_with_jvm_first(F.col("value"), ["headers", "body"], _python_event, stand_in).alias("e"))
    got = [(r.e.headers, None if r.e.body is None else bytes(r.e.body), r.e.error) for r in merged.collect()]
    expected = [(h, b, None) for _, h, b in GOOD] + [(None, None, "truncated"), (None, None, "null")]
    assert got == expected


def test_an_extreme_length_is_truncated(spark):
    """The payloads are made up: their body or header claims to be almost 2 to the 63 bytes long."""
    huge = bytes.fromhex("feffffffffffffffff01")
    df = spark.createDataFrame([(b"\x00" + huge + b"abc",), (b"\x02" + huge + b"abc",)], "value binary")
    assert [r[0] for r in df.select(decode_event("value")["error"]).collect()] == ["truncated"] * 2
