"""Search queries in one spelling, whatever encoding and width they were typed in."""

from __future__ import annotations

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.session import ship_package

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_query(body: bytes | None) -> str | None:
    """``body`` read as UTF-8, else as GBK, in compatibility form with A-Z lower-cased
    and single spaces; null when it is in neither encoding or holds no text."""
    if body is None:
        return None
    for charset in ("utf-8", "gbk"):
        try:
            text = body.decode(charset)
        except UnicodeDecodeError:
            continue
        return " ".join(unicodedata.normalize("NFKC", text).translate(_LOWER).split()) or None
    return None


def _plain_queries(bodies: pa.Array) -> pa.Array:
    return pa.array([plain_query(b) for b in bodies.to_pylist()], pa.string())


def normalized_query(body: Column | str) -> Column:
    """:func:`plain_query` over a binary column."""
    ship_package()
    return F.arrow_udf("string")(_plain_queries).asNondeterministic()(body)
