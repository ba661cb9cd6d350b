"""Turning body bytes into text in a configured charset.

Invalid byte sequences become U+FFFD instead of failing, like ``new String(bytes,
charset)`` on the JVM. UTF-8 and ISO-8859-1 stay inside Spark's generated code;
other charsets (GBK, UTF-16, ...) go through Python's codecs in an Arrow-batched
UDF, one batch of rows at a time.
"""

from __future__ import annotations

import codecs
import functools

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.session import ship_package

REPLACEMENT_CHAR = "�"

DEFAULT_CHARSET = "UTF-8"


def canonical_charset(name: str | None) -> str:
    """Upper-cased charset name; ``None`` means UTF-8."""
    if name is None or not str(name).strip():
        return DEFAULT_CHARSET
    cs = str(name).strip().upper()
    if cs in ("UTF8",):
        return "UTF-8"
    if cs in ("LATIN1", "LATIN-1", "ISO8859-1", "ISO_8859_1", "ISO-8859-1"):
        return "ISO-8859-1"
    return cs


def _python_decoder(charset: str):
    cs = canonical_charset(charset)
    if cs == "UTF-16":
        # The JVM reads UTF-16 without a byte-order mark as big-endian.
        def dec(b: bytes) -> str:
            if b[:2] in (codecs.BOM_UTF16_BE, codecs.BOM_UTF16_LE):
                return b.decode("utf-16", "replace")
            return b.decode("utf-16-be", "replace")

        return dec
    if cs == "UTF-32":
        def dec32(b: bytes) -> str:
            if b[:4] in (codecs.BOM_UTF32_BE, codecs.BOM_UTF32_LE):
                return b.decode("utf-32", "replace")
            return b.decode("utf-32-be", "replace")

        return dec32
    codec = codecs.lookup(cs).name  # raises LookupError for unknown names

    def dec_any(b: bytes) -> str:
        return b.decode(codec, "replace")

    return dec_any


def decode_bytes(data: bytes | None, charset: str | None) -> str | None:
    """Python form of :func:`decode_text`, for handlers and tests."""
    if data is None:
        return None
    return _python_decoder(canonical_charset(charset))(data)


@functools.lru_cache(maxsize=None)
def _charset_udf(charset: str):
    decode_one = _python_decoder(charset)

    def decode_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if v is None else decode_one(v) for v in values.to_pylist()],
            pa.string(),
        )

    decode_batch.__annotations__ = {"values": pa.Array, "return": pa.Array}
    ship_package()
    return F.arrow_udf("string")(decode_batch).asNondeterministic()


def is_supported_charset(name: str | None) -> bool:
    try:
        _python_decoder(canonical_charset(name))
        return True
    except LookupError:
        return False


def decode_text(body: Column | str, charset: str | None = DEFAULT_CHARSET) -> Column:
    """Decodes a binary column in ``charset``, substituting U+FFFD for bad bytes."""
    col = F.col(body) if isinstance(body, str) else body
    cs = canonical_charset(charset)
    if cs == "UTF-8":
        return F.make_valid_utf8(col.cast("string"))
    if cs == "ISO-8859-1":
        # Every byte is a valid Latin-1 character, so the JVM decoder never fails.
        return F.decode(col, "ISO-8859-1")
    return _charset_udf(cs)(col)


def is_clean_text(body: Column | str, charset: str | None = DEFAULT_CHARSET) -> Column:
    """True when the bytes are a valid sequence in ``charset`` (no U+FFFD needed).

    UTF-8 is checked in Spark; other charsets try a strict decode in Python.
    """
    col = F.col(body) if isinstance(body, str) else body
    cs = canonical_charset(charset)
    if cs == "UTF-8":
        return F.is_valid_utf8(col.cast("string"))
    if cs == "ISO-8859-1":
        return F.lit(True)
    return _clean_udf(cs)(col)


@functools.lru_cache(maxsize=None)
def _clean_udf(charset: str):
    cs = canonical_charset(charset)
    if cs in ("UTF-16", "UTF-32"):
        decode_one = _python_decoder(cs)

        def check(b: bytes) -> bool:
            return REPLACEMENT_CHAR not in decode_one(b)
    else:
        codec = codecs.lookup(cs).name

        def check(b: bytes) -> bool:
            try:
                b.decode(codec, "strict")
                return True
            except UnicodeDecodeError:
                return False

    def check_batch(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else check(v) for v in values.to_pylist()], pa.bool_())

    check_batch.__annotations__ = {"values": pa.Array, "return": pa.Array}
    ship_package()
    return F.arrow_udf("boolean")(check_batch).asNondeterministic()


def collapse_replacements(text: Column | str) -> Column:
    """Collapses each run of U+FFFD to one, so decoders that substitute per
    byte and per sequence compare equal."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, REPLACEMENT_CHAR + "+", REPLACEMENT_CHAR)


def _decode_mixed(values: pa.Array, names: pa.Array) -> pa.Array:
    decoders: dict = {}
    out = []
    for v, name in zip(values.to_pylist(), names.to_pylist()):
        if v is None:
            out.append(None)
            continue
        dec = decoders.get(name)
        if dec is None:
            dec = decoders[name] = _python_decoder(canonical_charset(name))
        out.append(dec(v))
    return pa.array(out, pa.string())


_mixed_udf = None


def decode_text_with_charset_column(body: Column, charset: Column) -> Column:
    """Decodes each row in the charset named by another column, in Python."""
    global _mixed_udf
    ship_package()
    if _mixed_udf is None:
        _mixed_udf = F.arrow_udf("string")(_decode_mixed).asNondeterministic()
    return _mixed_udf(body, charset)
