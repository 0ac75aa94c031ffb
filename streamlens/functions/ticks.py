"""Time arithmetic in epoch seconds, independent of the session time zone.

A *tick* is a time at which a result is reported. It covers the rows with strictly earlier timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86_400


def floor_to(seconds: Column, width: int) -> Column:
    """Round ``seconds`` down to a multiple of ``width``."""
    return seconds if width == 1 else seconds - pmod(seconds, lit(width))


def bucket_start(ts: Column | str, width: int) -> Column:
    """Return the start of the ``width``-second bucket that contains a timestamp."""
    return floor_to(unix_seconds(ts), width)


def next_tick(ts: Column | str, step: int) -> Column:
    """Return the first multiple of ``step`` seconds strictly after a timestamp."""
    return bucket_start(ts, step) + step


def tick_after(epoch_seconds: int, step: int) -> int:
    """Compute :func:`next_tick` for a Python integer."""
    return (epoch_seconds // step + 1) * step


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))
