"""Ordered scans per key that stay balanced when one key holds much of the data.

Detection rules look at a key's events in ``(ts, seq)`` order: the previous
event, the next payment, the n-th click of the day. The textbook form is a
window function partitioned by the key, which puts every event of a key in one
task; an attacked account or a flooding user can hold a third of a log.

Here each key's events are cut into time buckets (one minute by default) and
scanned per ``(key, bucket)``. What crosses a bucket boundary is a small
summary per bucket (a count, an edge event), carried forward with a window
over the summaries of a key, whose size is bounded by the time span divided
by the bucket and not by the number of events. The summary is joined back on
``(key, bucket)``; the detail rows are already partitioned that way, so only
the summary moves. Keys must not be null; filter or fill them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros, micros

DEFAULT_BUCKET = "1 minute"


def _bucket(ts: str, bucket: str | int) -> Column:
    return F.floor(micros(ts) / F.lit(duration_micros(bucket)))


def running_count(
    df: DataFrame,
    keys: list[str],
    ts: str = "ts",
    seq: str = "seq",
    weight: str | Column | None = None,
    name: str = "n",
    bucket: str | int = DEFAULT_BUCKET,
    weights: dict[str, str | Column] | None = None,
) -> DataFrame:
    """Running sum of ``weight`` (1 per row by default) up to and including each row.

    Rows of a key are ordered by ``(ts, seq)``; with the default weight the
    result is the row's 1-based position within its key. ``weights`` computes
    several running sums at once, as ``{name: weight}``.
    """
    if weights is None:
        weights = {name: weight if weight is not None else F.lit(1)}
    sums = {
        n: (F.col(w) if isinstance(w, str) else w).cast("long") for n, w in weights.items()
    }
    d = df.withColumn("_b", _bucket(ts, bucket))
    for n, w in sums.items():
        d = d.withColumn(f"_w_{n}", w)
    within = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col(ts), F.col(seq))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for n in sums:
        d = d.withColumn(f"_l_{n}", F.sum(f"_w_{n}").over(within))
    totals = d.groupBy(*keys, "_b").agg(*[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in sums])
    before = (
        Window.partitionBy(*keys)
        .orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys,
        "_b",
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums],
    )
    out = d.join(offsets, [*keys, "_b"])
    for n in sums:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.col(f"_l_{n}"))
    drop = ["_b"] + [f"_{p}_{n}" for n in sums for p in ("w", "l", "o")]
    return out.drop(*drop)


def nearest(
    df: DataFrame,
    keys: list[str],
    ts: str = "ts",
    seq: str = "seq",
    fields: list[str] | None = None,
    direction: str = "previous",
    where: Column | None = None,
    name: str = "near",
    bucket: str | int = DEFAULT_BUCKET,
) -> DataFrame:
    """Adds ``name``: the nearest other row of the same key satisfying ``where``.

    ``direction='previous'`` looks strictly before the row in ``(ts, seq)``
    order, ``'next'`` strictly after. The value is a struct of ``ts``, ``seq``
    and ``fields`` (null when there is no such row).
    """
    fields = fields or []
    cond = where if where is not None else F.lit(True)
    payload = F.when(cond, F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"), *fields))
    d = df.withColumn("_b", _bucket(ts, bucket)).withColumn("_s", payload)
    if direction == "previous":
        order = [F.col(ts).asc(), F.col(seq).asc()]
        edge = F.max("_s")
        border = F.col("_b").asc()
    elif direction == "next":
        order = [F.col(ts).desc(), F.col(seq).desc()]
        edge = F.min("_s")
        border = F.col("_b").desc()
    else:
        raise ValueError("direction must be 'previous' or 'next'")
    # A growing frame ending one row back is evaluated incrementally, in one
    # pass per partition; "next" is the same scan in descending order.
    within = (
        Window.partitionBy(*keys, "_b")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_local", F.last("_s", ignorenulls=True).over(within))
    edges = d.groupBy(*keys, "_b").agg(edge.alias("_edge"))
    across = (
        Window.partitionBy(*keys)
        .orderBy(border)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = edges.select(
        *keys, "_b", F.last("_edge", ignorenulls=True).over(across).alias("_carry")
    )
    out = d.join(carry, [*keys, "_b"]).withColumn(name, F.coalesce("_local", "_carry"))
    return out.drop("_b", "_s", "_local", "_carry")


def prior_max(
    df: DataFrame,
    order_col: str,
    value: str,
    name: str = "prior_max",
    block_bits: int = 16,
    fan_bits: int = 12,
) -> DataFrame:
    """Adds ``name``: the largest ``value`` among rows with a smaller ``order_col``.

    This is a prefix maximum over a whole log in log order (``seq`` or
    ``line_id``), e.g. the newest event time seen before a record arrived,
    which decides whether the record was late. It is computed in three
    levels: within blocks of ``2**block_bits`` consecutive positions, over the
    block maxima within groups of ``2**fan_bits`` blocks, and over the group
    maxima, of which there is one per ``2**(block_bits + fan_bits)`` positions.
    Only the last, tiny level is a single sorted list: about 4,000 rows per
    ``10**12`` positions. Blocks are small enough that a log of a few hundred
    thousand rows still spreads over several tasks.
    """
    d = df.withColumn("_blk", F.shiftright(F.col(order_col), block_bits))
    within = (
        Window.partitionBy("_blk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_local", F.max(value).over(within))
    blocks = (
        d.groupBy("_blk")
        .agg(F.max(value).alias("_bm"))
        .withColumn("_grp", F.shiftright("_blk", fan_bits))
    )
    in_group = (
        Window.partitionBy("_grp").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn("_in_grp", F.max("_bm").over(in_group))
    groups = blocks.groupBy("_grp").agg(F.max("_bm").alias("_gm"))
    before_group = Window.orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("_grp", F.max("_gm").over(before_group).alias("_before_grp"))
    carry = blocks.join(groups, "_grp").select(
        "_blk", F.greatest("_in_grp", "_before_grp").alias("_carry")
    )
    out = d.join(carry, "_blk").withColumn(name, F.greatest("_local", "_carry"))
    return out.drop("_blk", "_local", "_carry")
