"""Parsing of consumer positions stored as decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(text: Column) -> Column:
    """Removes leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_position(text: Column | str) -> Column:
    """The stored text as a non-negative offset, or null when it is unusable.

    Surrounding white space is ignored; anything but ASCII digits (empty text,
    ``null``, ``-1``, signs, decimals) gives null, as does a value beyond bigint.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = strip_space(col)
    return F.when(trimmed.rlike("^[0-9]+$"), trimmed.try_cast("bigint"))
