"""Topic lists as typed in settings: ``"a, b,,a"`` means ``[a, b]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.positions import strip_space


def split_topic_list(topics: Column | str) -> Column:
    """Splits on commas, trims each item, drops empty items and repeats.

    Order of first appearance is kept and names stay case-sensitive.
    """
    col = F.col(topics) if isinstance(topics, str) else topics
    items = F.transform(F.split(col, ",", -1), strip_space)
    return F.array_distinct(F.filter(items, lambda t: t != F.lit("")))


def parse_topic_list(topics: str) -> list[str]:
    """Python form of :func:`split_topic_list` for arguments given by a caller."""
    seen: list[str] = []
    for item in topics.split(","):
        name = item.strip()
        if name and name not in seen:
            seen.append(name)
    return seen
