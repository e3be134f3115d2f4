"""Windowed counts, rankings and visitor counts on streams.

Hourly windows are taken on the watermarked event time, so a window is final
exactly when event time passes its end and Spark evicts its state then. Sliding
windows are counted from stored panes instead; see ``pane_sliding_counts``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import bitmap_offset
from tidemark.functions.time import duration_micros, event_time, floor_to, micros
from tidemark.operators.ranking import top_n
from tidemark.sources import sinks
from tidemark.sources.merged import read_if_written
from tidemark.sources.tables import read_table_stream
from tidemark.streaming.dedup import windows_of_records
from tidemark.streaming.kept import Clock, Panes, first_deliveries
from tidemark.streaming.runner import Output, run, run_batches


def pane_sliding_counts(
    stream: DataFrame,
    keys: list[str],
    out: Output,
    seq: str = "seq",
    size: str = "1 hour",
    slide: str = "5 seconds",
    delay: str = "1 second",
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sliding counts per key on a stream that stores panes, not windows.

    Every micro-batch counts its new records per key and pane, redelivered
    copies left out, and adds them to the stored panes. It then emits the
    windows that became final, which end after the previous watermark and at or
    before the new one, from the panes they cover. A late record so counts in each
    of its windows that is still open. ``finish`` turns the final counts into what
    is emitted, such as a ranking.

    All writes are keyed by batch id, so a replayed batch changes nothing.
    Output: ``keys, window_end, cnt``, or the columns of ``finish``.
    """
    spark, delay_us = stream.sparkSession, duration_micros(delay)
    panes, clock = Panes(stream, out.table("panes"), keys, size, slide), Clock(spark, out.table("clock"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, out.table("seen"), batch_id, seq)
        panes.add(fresh, batch_id)
        before, now = clock.advance(fresh, batch_id)
        fresh.unpersist()
        if now is not None and now != before:
            final = panes.closed(batch_id, None if before is None else before - delay_us, now - delay_us)
            final = finish(final) if finish else final
            final.write.mode("overwrite").parquet(f"{out.result}/batch_id={batch_id}")

    run_batches(stream, emit, out.checkpoint(), "append")
    types = stream.select(*keys, F.col("ts").alias("window_end"), F.lit(0).cast("long").alias("cnt"))
    schema = (finish(types) if finish else types).schema
    return read_if_written(spark, out.result, schema).select(*schema.names)


def _events(spark: SparkSession, source: str, table: str, files_per_batch, epoch="epoch_s", unit="s"):
    s = read_table_stream(spark, source, table, files_per_batch)
    return s.withColumn("ts", event_time(epoch, unit))


def _views(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("behavior") == F.lit("pv"))


def page_views_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly page views over a stream of behaviour log files, each hour emitted once closed."""
    o = Output(out)
    v = _views(_events(spark, source, "behavior_log", files_per_batch)).select("seq", "ts")
    counts = windows_of_records(v, "1 hour", "1 hour").groupBy("window").agg(F.count(F.lit(1)).alias("pv"))
    run(counts.select(F.col("window.end").alias("window_end"), "pv"), o.result, o.checkpoint())
    return spark.read.parquet(o.result)


def unique_visitors_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    """Exact hourly unique visitors over a stream, each hour emitted once closed.

    Streams cannot count distinct values directly, so users are first grouped
    per hour and the groups are then counted per hour; a null user forms one
    group that is not counted.
    """
    o = Output(out)
    v = _views(_events(spark, source, "behavior_log", files_per_batch)).select("user_id", "ts")
    v = v.withWatermark("ts", "1 second")
    per_user = v.groupBy(F.window("ts", "1 hour"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_hour = per_user.groupBy(F.window(F.window_time("window"), "1 hour")).agg(
        F.count("user_id").alias("uv")
    )
    run(per_hour.select(F.col("window.end").alias("window_end"), "uv"), o.result, o.checkpoint())
    return spark.read.parquet(o.result)


def hot_items_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int | None = None, n: int = 5
) -> DataFrame:
    """The hot item ranking over a stream, each window ranked once it is final."""
    v = _views(_events(spark, source, "behavior_log", files_per_batch)).select("seq", "item_id", "ts")
    ranked = lambda counts: top_n(counts, ["window_end"], "item_id", n)
    return pane_sliding_counts(v, ["item_id"], Output(out), slide="5 minutes", finish=ranked)


def ad_clicks_by_province_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    """Sliding hourly ad clicks per province, every 5 s, each window emitted once final."""
    c = _events(spark, source, "ad_clicks", files_per_batch).select("seq", "province", "ts")
    return pane_sliding_counts(c, ["province"], Output(out))


def channel_behavior_counts_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    """Sliding hourly marketing actions per channel and behaviour, on event time."""
    e = _events(spark, source, "market_events", files_per_batch, "epoch_ms", "ms")
    return pane_sliding_counts(e.select("seq", "channel", "behavior", "ts"), ["channel", "behavior"], Output(out))


def channel_arrivals_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    """Sliding hourly marketing actions per channel and behaviour, on the time the collector received them."""
    e = _events(spark, source, "market_arrivals", files_per_batch, "arrived_ms", "ms")
    return pane_sliding_counts(e.select("seq", "channel", "behavior", "ts"), ["channel", "behavior"], Output(out))


def running_unique_visitors_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int | None = None, bits: int = 30
) -> DataFrame:
    """The bitmap hourly unique visitor table, kept up to date from a stream.

    State is a set of 32768-bit bucket bitmaps per hour; each micro-batch
    upserts the set-bit counts of the buckets it changed, keyed by batch id,
    and the hour's value is the sum of its buckets' latest counts.
    """
    o = Output(out)
    buckets_path = o.table("buckets")
    v = _views(_events(spark, source, "behavior_log", files_per_batch))
    v = v.where(F.col("user_id").isNotNull()).select("user_id", "ts")
    off = bitmap_offset("user_id", bits)
    placed = v.select(
        F.timestamp_micros(floor_to(micros("ts"), 3_600_000_000) + F.lit(3_600_000_000)).alias("window_end"),
        F.bitmap_bucket_number(off).alias("bucket"),
        F.bitmap_bit_position(off).alias("pos"),
    ).withWatermark("window_end", f"{3_600_000_000 + 1_000_000} microseconds")
    bitmaps = placed.groupBy("window_end", "bucket").agg(F.bitmap_construct_agg("pos").alias("bits"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select("window_end", "bucket", F.bitmap_count("bits").alias("set_bits"))
        sinks.upsert_window_metrics(counts, buckets_path, ["window_end", "bucket"], "batch_id", batch_id)

    run_batches(bitmaps, handle, o.checkpoint(), "update")
    latest = sinks.read_window_metrics(spark, buckets_path, ["window_end", "bucket"], ["set_bits"], "batch_id")
    return latest.groupBy("window_end").agg(F.sum("set_bits").alias("uv"))
