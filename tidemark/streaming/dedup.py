"""Dropping redelivered copies from a stream with bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros


def drop_redeliveries(
    stream: DataFrame, key: str = "seq", ts: str = "ts", delay: str = "1 second"
) -> DataFrame:
    """Keeps the first delivery of each record of a watermarked stream.

    Copies are exact, so they share the event time; keying the deduplication
    on ``(key, ts)`` lets Spark evict a record's entry once the watermark
    passes its time, after which any further copy is late and dropped anyway.
    """
    return stream.withWatermark(ts, delay).dropDuplicates([key, ts])


def windows_of_records(
    stream: DataFrame, size: str, slide: str, key: str = "seq", ts: str = "ts", delay: str = "1 second"
) -> DataFrame:
    """One row per record and ``window`` it falls into, redelivered copies left out.

    Copies are told per window, so a late record still counts in each of its
    windows that event time has not yet closed.
    """
    span, step = (f"{duration_micros(d)} microseconds" for d in (size, slide))
    placed = stream.withWatermark(ts, delay).withColumn("window", F.window(ts, span, step))
    return placed.dropDuplicates([key, "window"])
