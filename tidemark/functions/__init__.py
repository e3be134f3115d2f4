"""Column expressions shared by the operators."""

from tidemark.functions.time import (
    duration_micros,
    event_time,
    local_day,
    utc_day,
    window_end_tumbling,
)
from tidemark.functions.hashing import bitmap_offset

__all__ = [
    "duration_micros",
    "event_time",
    "local_day",
    "utc_day",
    "window_end_tumbling",
    "bitmap_offset",
]
