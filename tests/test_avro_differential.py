"""The envelope parser against Apache Avro's own decoder, on generated payloads.

Payloads are made up for the test: envelopes written with random headers,
bodies and block layouts, plus truncated and corrupted copies of them.
"""

import random

import pytest
from py4j.protocol import Py4JJavaError

from logweir.functions.envelope import MalformedEnvelope, parse_envelope
from logweir.functions.envelope_batch import parse_batch

ENVELOPE_SCHEMA = (
    '{"type": "record", "name": "Event", "fields": ['
    '{"name": "headers", "type": {"type": "map", "values": "string"}}, {"name": "body", "type": "bytes"}]}'
)


def zigzag(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n >= 0x80:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def text(rng, n, alphabet="ab_-Hhost.é中"):
    return "".join(rng.choice(alphabet) for _ in range(n))


def envelope(rng, alphabet="ab_-Hhost.é中") -> bytes:
    items = [(text(rng, rng.randrange(0, 6), alphabet), text(rng, rng.randrange(0, 70), alphabet))
             for _ in range(rng.randrange(0, 7))]
    if items and rng.random() < 0.2:
        items.append((items[0][0], "repeat"))
    out = bytearray()
    i = 0
    while i < len(items):
        block = items[i : i + rng.randrange(1, 4)]
        i += len(block)
        encoded = b"".join(zigzag(len(k.encode())) + k.encode() + zigzag(len(v.encode())) + v.encode() for k, v in block)
        if rng.random() < 0.5:
            out += zigzag(-len(block)) + zigzag(len(encoded)) + encoded
        else:
            out += zigzag(len(block)) + encoded
    out += zigzag(0)
    body = bytes(rng.randrange(256) for _ in range(rng.choice([0, 3, 70, 200, 9000])))
    out += zigzag(len(body)) + body
    if rng.random() < 0.2:
        out += b"\xff\x00trailing"
    return bytes(out)


def samples(n=300, seed=11, alphabet="ab_-Hhost.é中", corrupt=True):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        e = envelope(rng, alphabet)
        out.append(e)
        out.append(e[: rng.randrange(1, len(e) + 1)])
        if corrupt:
            bad = bytearray(e)
            bad[rng.randrange(len(bad))] = rng.randrange(256)
            out.append(bytes(bad))
    return out


@pytest.fixture(scope="module")
def avro(spark):
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(ENVELOPE_SCHEMA)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    factory = jvm.org.apache.avro.io.DecoderFactory.get()

    def decode(payload: bytes):
        try:
            record = reader.read(None, factory.binaryDecoder(bytearray(payload), None))
        except Py4JJavaError:
            return None
        headers = {str(k): str(v) for k, v in dict(record.get("headers")).items()}
        buf = record.get("body")
        body = bytes(buf.array())[buf.position() : buf.limit()] if buf is not None else None
        return headers, body

    return decode


def test_parser_agrees_with_avro(avro):
    cases = samples()
    for payload in cases:
        expected = avro(payload)
        try:
            got = parse_envelope(payload)
        except MalformedEnvelope:
            got = None
        if expected is None:
            assert got is None, payload.hex()
        else:
            assert got is not None, payload.hex()
            assert got[0] == expected[0] and got[1] == expected[1], payload.hex()


def test_batch_parser_agrees_with_row_parser():
    import pyarrow as pa

    cases = samples(seed=5, alphabet="ab_-Hhost.", corrupt=False) + [None, b""]
    parsed = parse_batch(pa.array(cases, pa.binary()), True)
    assert parsed is not None
    headers, body, error = (a.to_pylist() for a in parsed)
    for i, payload in enumerate(cases):
        if payload is None:
            assert error[i] == "null"
            continue
        try:
            h, b = parse_envelope(payload)
            assert error[i] is None and body[i] == b and dict(headers[i]) == h
        except MalformedEnvelope as bad:
            assert error[i] == bad.reason and body[i] is None and headers[i] is None
