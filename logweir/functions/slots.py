"""Arrival slots of the record log.

Records are fetched in fixed slots of processing time; ``batch_id`` numbers the
slots from an origin. A slot is the unit the per-batch jobs give meaning to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SlotClock:
    """Maps slot numbers to wall-clock times."""

    origin_ms: int = 1709510400000  # 2024-03-04 00:00:00 UTC, start of slot 0
    slot_seconds: int = 10

    def start_ms(self, batch_id: Column) -> Column:
        return F.lit(self.origin_ms) + F.lit(self.slot_seconds * 1000) * batch_id.cast("bigint")

    def start(self, batch_id: Column) -> Column:
        """Start of the slot as a timestamp (independent of the session time zone)."""
        return F.timestamp_millis(self.start_ms(batch_id))


DEFAULT_CLOCK = SlotClock()
SLOTS_PER_HOUR = 3600 // DEFAULT_CLOCK.slot_seconds


def hour_no(batch_id: Column) -> Column:
    """The hour of arrival that a slot lies in, counted from the first."""
    return F.floor(batch_id / SLOTS_PER_HOUR)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as double, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


def minute_start(ts: Column) -> Column:
    """Truncates a timestamp to its UTC minute."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * 60)
