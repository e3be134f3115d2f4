"""Event-time expressions.

All window and day arithmetic is done on epoch microseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "us": 1,
    "microsecond": 1,
    "ms": 1_000,
    "millisecond": 1_000,
    "s": 1_000_000,
    "sec": 1_000_000,
    "second": 1_000_000,
    "m": 60_000_000,
    "min": 60_000_000,
    "minute": 60_000_000,
    "h": 3_600_000_000,
    "hour": 3_600_000_000,
    "d": 86_400_000_000,
    "day": 86_400_000_000,
}

_DURATION = re.compile(r"^\s*([+-]?\d+)\s*([a-zA-Z]+?)s?\s*$")


def duration_micros(value: str | int | float) -> int:
    """A duration as whole microseconds.

    Accepts a number of seconds or text such as ``'1 hour'``, ``'5 minutes'``,
    ``'2s'`` or ``'15m'``.
    """
    if isinstance(value, (int, float)):
        return int(round(value * 1_000_000))
    m = _DURATION.match(value)
    if not m:
        raise ValueError(f"not a duration: {value!r}")
    amount, unit = int(m.group(1)), m.group(2).lower()
    if unit not in _UNITS:
        raise ValueError(f"unknown duration unit in {value!r}")
    return amount * _UNITS[unit]


def event_time(column: str | Column, unit: str = "s") -> Column:
    """Epoch seconds (``unit='s'``) or milliseconds (``unit='ms'``) as a timestamp."""
    c = F.col(column) if isinstance(column, str) else column
    if unit == "s":
        return F.timestamp_seconds(c)
    if unit == "ms":
        return F.timestamp_millis(c)
    raise ValueError(f"unit must be 's' or 'ms', got {unit!r}")


def micros(ts: str | Column) -> Column:
    """Epoch microseconds of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def floor_to(us: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above ``us`` (epoch aligned)."""
    return us - F.pmod(us, F.lit(step_us))


def window_end_tumbling(ts: str | Column, size: str | int) -> Column:
    """End of the epoch-aligned tumbling window ``[start, start + size)`` holding ``ts``."""
    size_us = duration_micros(size)
    return F.timestamp_micros(floor_to(micros(ts), size_us) + F.lit(size_us))


def day_at_offset(ts: str | Column, offset_seconds: int) -> Column:
    """Calendar date of ``ts`` in a fixed zone ``offset_seconds`` east of UTC."""
    day_us = 86_400_000_000
    shifted = micros(ts) + F.lit(offset_seconds * 1_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(day_us)).cast("int"))


def parse_offset(utc_offset: str) -> int:
    """``'+08:00'`` as seconds east of UTC."""
    m = re.match(r"^([+-])(\d{2}):?(\d{2})$", utc_offset.strip())
    if not m:
        raise ValueError(f"not a UTC offset: {utc_offset!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def local_day(ts: str | Column, utc_offset: str = "+08:00") -> Column:
    """Calendar date of ``ts`` at a fixed UTC offset such as ``'+08:00'``."""
    return day_at_offset(ts, parse_offset(utc_offset))


def utc_day(ts: str | Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return day_at_offset(ts, 0)
