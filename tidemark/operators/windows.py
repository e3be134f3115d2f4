"""Windowed counts on event time.

Windows are half-open ``[start, end)``, aligned to the epoch and labelled by
their end; a window without rows gives no row.

Sliding windows start from pane aggregation (Li et al., "No Pane, No Gain",
SIGMOD Record 2005): rows are first counted per key and pane, a pane being
``gcd(size, slide)`` long, with partial counts combined map-side, so a hot key
costs one row per pane and partition rather than one per event. A pane's count
then enters the windows covering it as two steps, and a running sum of the
steps per key gives every window's count; the windows are only spelled out at
the very end, straight into the output, so nothing is copied ``size / slide``
times before a shuffle. ``F.window`` instead copies each raw row into every
window (720 copies for 1 hour every 5 s) and aggregates the copies.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros, floor_to, micros


def _ceil_to(us: Column, step_us: int) -> Column:
    """Smallest multiple of ``step_us`` not below ``us``."""
    return us + F.pmod(-us, F.lit(step_us))


def windowed_count(
    df: DataFrame,
    keys: list[str],
    ts: str = "ts",
    size: str | int = "1 hour",
    slide: str | int | None = None,
    count_col: str = "cnt",
    end_col: str = "window_end",
    not_before: str | Column | None = None,
    weight: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Rows per key and window: ``keys + [window_end, cnt]``.

    With ``weight``, each row counts that many times (pre-counted rows). With
    ``tasks``, for keys so many that counting hardly shortens the rows, so many
    tasks count them and spell out the sliding windows.

    ``slide=None`` gives tumbling windows. ``not_before``, a timestamp column,
    excludes a row from every window ending at or before it; it expresses
    lateness rules such as "a row does not count in windows that had closed
    before it arrived".
    """
    size_us = duration_micros(size)
    slide_us = size_us if slide is None else duration_micros(slide)
    if size_us <= 0 or slide_us <= 0:
        raise ValueError("size and slide must be positive")
    us = micros(ts)
    tally = F.count(F.lit(1)) if weight is None else F.sum(weight)
    if slide_us == size_us and not_before is None:
        out = df.groupBy(
            *keys, (floor_to(us, size_us) + F.lit(size_us)).alias("_end")
        ).agg(tally.alias(count_col))
        return out.select(
            *keys, F.timestamp_micros("_end").alias(end_col), count_col
        )

    pane_us = gcd(size_us, slide_us)
    pane = floor_to(us, pane_us)
    # Window starts are multiples of slide; a window covers a pane when
    # start <= pane and pane + pane_len <= start + size.
    first_start = _ceil_to(pane + F.lit(pane_us - size_us), slide_us)
    if not_before is not None:
        nb = micros(not_before)
        # Ends are start + size; keep only ends strictly after not_before.
        first_allowed = floor_to(nb - F.lit(size_us), slide_us) + F.lit(slide_us)
        first_start = F.when(nb.isNull(), first_start).otherwise(
            F.greatest(first_start, first_allowed)
        )
    placed = df.withColumns({"_pane": pane, "_first": first_start})
    if tasks:
        placed = placed.repartition(tasks, *keys, "_pane")
    panes = placed.groupBy(*keys, "_pane", "_first").agg(tally.alias("_n"))
    # Each pane adds its count to the window ends first_end, first_end + slide,
    # ..., last_end: a +n step at first_end and a -n step one slide after
    # last_end. The running sum of the steps, per key in end order, is the
    # window count, constant between consecutive steps.
    last_start = floor_to(F.col("_pane"), slide_us)
    first_end = F.col("_first") + F.lit(size_us)
    after_last = last_start + F.lit(size_us + slide_us)
    steps = panes.where(F.col("_first") <= last_start).select(
        *keys,
        F.explode(
            F.array(
                F.struct(first_end.alias("_at"), F.col("_n").alias("_d")),
                F.struct(after_last.alias("_at"), (-F.col("_n")).alias("_d")),
            )
        ).alias("_step"),
    ).select(*keys, "_step._at", "_step._d")
    # Per key there are at most two steps per pane, so a key's list is bounded
    # by the time span over the pane length, however many events it has.
    # Several steps may share a time; only the last of them carries the full
    # sum and the distance to the next time, the others span nothing.
    if tasks:
        steps = steps.repartition(tasks, *keys)
    w = Window.partitionBy(*keys).orderBy("_at", "_d")
    segments = steps.select(
        *keys,
        "_at",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_v"),
        F.lead("_at").over(w).alias("_next"),
    ).where((F.col("_v") > 0) & (F.col("_next") > F.col("_at")))
    ends = F.sequence(F.col("_at"), F.col("_next") - F.lit(slide_us), F.lit(slide_us))
    out = segments.select(*keys, F.explode(ends).alias("_end"), F.col("_v").alias(count_col))
    return out.select(*keys, F.timestamp_micros("_end").alias(end_col), count_col)


def tumbling_window_end(ts: str, size: str | int = "1 hour") -> Column:
    """End of the tumbling window holding ``ts``."""
    size_us = duration_micros(size)
    return F.timestamp_micros(floor_to(micros(ts), size_us) + F.lit(size_us))
