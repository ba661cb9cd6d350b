"""Web archives (WARC 1.1) compressed with zstandard: one frame per record, the dictionary in front."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.staging import hash_sample, slices, staged, utf8
from logweir.session import new_run_dir, ship_package

DICTIONARY_FRAME = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32 << 10
# Pages that the dictionary is trained on, and the code points used of each.
TRAINING_PAGES, TRAINING_CHARS = 500, 20_000
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = re.compile(r"<urn:page:(-?\d+)>\Z")

RECORD_SCHEMA = (
    "record_type string, page_id bigint, url string, refers_to bigint, payload_digest string,"
    " payload_bytes bigint, payload binary, error string"
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages, chosen by a hash; empty if they are too few to train one."""
    begins = pages.where("length(html) > 0").select("page_id", F.substring("html", 1, TRAINING_CHARS).alias("html"))
    sample = hash_sample(begins, TRAINING_PAGES, pages.count(), "page_id", "html")
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r["html"].encode() for r in sample.collect()]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _header(fields: Iterable[tuple[str, str]]) -> bytes:
    return "".join(["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields), "\r\n"]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [
        ("WARC-Type", "revisit" if is_revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if is_revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return _header(fields) + block + b"\r\n\r\n"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(uri)


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``); returns ``path`` and ``records`` per file.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest ``page_id`` is stored as a response and the others as
    revisits of it; rows that repeat that smallest id are responses too. A null
    html is an empty payload. A null ``page_id`` is written without a number, and
    never referred to. Each task writes one archive into ``folder`` (by default
    under the shared checkpoint folder), under a name of its own, so that a
    repeated task leaves the other's file alone; only the returned files count.
    """
    ship_package(pages.sparkSession)
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    known = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    dictionary = train_dictionary(known)
    repeated = staged(
        known.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and original is not null")
        .select("digest", "original"),
        "repeated-payloads",
    )
    marked = known.join(repeated, "digest", "left").select("page_id", "url", "html", "original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, records, out = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst", 0, None
        store, inside = _located(path)
        level = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for part in slices(batches):
            if out is None:
                store.create_dir(inside.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(inside, compression=None)
                stored = zstandard.compress(dictionary)
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored)
                info = b"software: logweir\r\nformat: WARC file version 1.1\r\n"
                fields = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date)]
                fields += [("Content-Type", "application/warc-fields"), ("Content-Length", str(len(info)))]
                out.write(level.compress(_header(fields) + info + b"\r\n\r\n"))
            for page_id, url, payload, original in zip(
                part.column(0).to_pylist(), part.column(1).to_pylist(), utf8(part.column(2)), part.column(3).to_pylist(), strict=True
            ):
                revisit = original is not None and page_id != original
                out.write(level.compress(record(page_id, url, payload or b"", original, revisit, date)))
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records], pa.int64())], ["path", "records"])

    return staged(marked.mapInArrow(write, "path string, records bigint"), "archive-files")


def frames(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, one zstandard frame each; raises ZstdError where a frame is broken or cut off.

    The dictionary is read from the leading skippable frame, where it may be
    compressed itself.
    """
    start, dictionary = stream.read(8), None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        content = stream.read(struct.unpack("<II", start)[1])
        if content.startswith(FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
        start = b""
    reader, rest = zstandard.ZstdDecompressor(dict_data=dictionary), start
    while rest or (rest := stream.read(READ_BYTES)):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise zstandard.ZstdError("the last frame is cut off")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def parse(data: bytes) -> dict[str, object]:
    """A record's columns as in ``read_archives``; ``error`` names the first check that fails."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}
    length = fields.get("content-length", "")
    found: dict[str, object] = {"record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri")}
    if not gap or not re.fullmatch(r"WARC/1\.[01]", first):
        return found | {"error": "no WARC header"}
    if missing := [f for f in ("warc-type", "warc-record-id", "warc-date") if not fields.get(f)]:
        return found | {"error": f"no {missing[0]}"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return found | {"error": "content-length does not match the block"}
    if found["record_type"] not in ("response", "revisit"):
        return found | {"error": None}
    for column, field in (("page_id", "warc-record-id"), ("refers_to", "warc-refers-to")):
        if number := PAGE_ID.match(fields.get(field, "")):
            found[column] = int(number[1])
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
    found |= {"payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, "error": None}
    if found["record_type"] == "revisit":
        return found | {"payload_bytes": int(size[1]) if size else None}
    if size and int(size[1]) != len(payload):
        found["error"] = "the payload's length does not match its HTTP header"
    elif found["payload_digest"] not in (None, sha1_base32(payload)):
        found["error"] = "the payload does not match its digest"
    return found | {"payload_bytes": len(payload), "payload": payload}


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The response and revisit records of the archives at ``path`` in ``files``.

    Columns: ``record_type``, ``page_id``, ``url``, ``refers_to`` (the page that a
    revisit repeats), ``payload_digest`` (SHA-1, base 32), ``payload_bytes`` (for
    revisits that of the page as fetched), ``payload`` (null for revisits, and for
    all without ``payloads``), and ``error``. That is null for a sound record; a
    record that fails a check of its headers, lengths or digest is returned with
    the reason, and a broken frame ends its file with one such row. Archives are
    read frame by frame, one record in memory at a time.
    """
    ship_package(files.sparkSession)
    names = [part.split()[0] for part in RECORD_SCHEMA.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [pa.field(n, pa.binary() if n == "payload" else pa.int64() if n in ("page_id", "refers_to", "payload_bytes") else pa.string()) for n in names]
        )
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inside = _located(path)
                rows, held = [], 0
                with store.open_input_stream(inside, compression=None) as stream:
                    try:
                        for data in frames(stream):
                            row = parse(data)
                            if row["record_type"] in ("response", "revisit") or row["error"]:
                                rows.append(row if payloads else row | {"payload": None})
                                held += len(data) if payloads else 256
                            if held > READ_BYTES:
                                yield pa.RecordBatch.from_pylist(rows, schema)
                                rows, held = [], 0
                    except zstandard.ZstdError as broken:
                        rows.append({"error": f"broken frame: {broken}"})
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = files.select("path").repartition(max(1, min(files.count(), 10_000)), "path")
    return spread.mapInArrow(read, RECORD_SCHEMA)
