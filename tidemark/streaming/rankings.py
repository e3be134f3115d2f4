"""Rankings kept current while counts come in, and what changes in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros, event_time
from tidemark.operators.ranking import ranking_changelog, top_n
from tidemark.sources.access import parse_access_log, requests
from tidemark.sources.merged import MergedTable, read_if_written
from tidemark.sources.tables import read_table_stream
from tidemark.streaming.kept import Clock, Panes, first_deliveries
from tidemark.streaming.runner import Output, run_batches

#: Tasks that hold the rankings of a micro-batch, a few rows for each window.
RANKING_TASKS = 8
CHANGES = "upto_seq long, is_add boolean, window_end timestamp, rank int, item_id long, cnt long"


def current_rankings(spark: SparkSession, path: str, key: str, key_type: str) -> MergedTable:
    """A table of rankings, one per window, kept by the hour: ``window_end, rank, key, cnt``."""
    schema = f"window_end timestamp, rank int, {key} {key_type}, cnt long"
    return MergedTable(spark, path, schema, ["window_end"], "floor(unix_seconds(window_end) / 3600)")


def rerank(
    rankings: MergedTable, panes: Panes, clock: Clock, rows: DataFrame, batch_id: int, n: int, hold_us: int
) -> tuple[DataFrame, DataFrame]:
    """Adds a micro-batch's rows and ranks again each window they change, unless event time closed it
    ``hold_us`` ago; returns the rankings of these windows before and after (cached)."""
    panes.add(rows, batch_id)
    reached, _ = clock.advance(rows, batch_id)
    counts = panes.changed(batch_id, None if reached is None else reached - hold_us)
    # Spark doesn't size the tasks of a cached table by their data.
    after = top_n(counts, ["window_end"], panes.keys[0], n, few_groups=True).repartition(RANKING_TASKS, "window_end").persist()
    before = rankings.of_parts(rankings.parts_of(after), batch_id)
    return before.join(after.select("window_end").distinct(), "window_end", "left_semi"), after


def hot_items_changes_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int | None = None, n: int = 5
) -> DataFrame:
    """What each micro-batch changes in the hot item rankings, open windows included.

    ``upto_seq, is_add, window_end, rank, item_id, cnt``: rows that no longer
    hold have ``is_add`` false, new ones true. ``upto_seq`` is the log position of
    the last view read; all changes up to one, retractions first, give the
    rankings over the views up to it. Views of a window that event time has
    closed are left out. Changes and rankings are written by batch id, so a
    batch that is run again after a failure repeats nothing.
    """
    o = Output(out)
    rankings = current_rankings(spark, o.table("rankings"), "item_id", "long")
    log = read_table_stream(spark, source, "behavior_log", files_per_batch).withColumn("ts", event_time("epoch_s"))
    views = log.where("behavior = 'pv'").select("seq", "item_id", "ts")
    panes, clock = Panes(views, o.table("panes"), ["item_id"], "1 hour", "5 minutes"), Clock(spark, o.table("clock"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, o.table("seen"), batch_id)
        upto = fresh.agg(F.max("seq")).first()[0]
        before, after = rerank(rankings, panes, clock, fresh, batch_id, n, duration_micros("1 second"))
        fresh.unpersist()
        if upto is not None:
            changes = ranking_changelog(before, after).select(F.lit(upto).alias("upto_seq"), "*")
            changes.write.mode("overwrite").parquet(f"{o.result}/batch_id={batch_id}")
            rankings.merge(after, batch_id)
        after.unpersist()

    run_batches(views, publish, o.checkpoint(), "append")
    return read_if_written(spark, o.result, f"{CHANGES}, batch_id long").drop("batch_id")


def hot_urls_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
    n: int = 5, delay: str = "2 seconds", lateness: str = "1 minute",
) -> DataFrame:
    """The hot URL rankings over a stream of access log files, revised while late lines count.

    A window takes lines until event time passes its end by ``delay + lateness``.
    Each micro-batch ranks the windows it touched again.
    """
    o = Output(out)
    rankings = current_rankings(spark, o.table("rankings"), "url", "string")
    lines = requests(parse_access_log(read_table_stream(spark, source, "access_log", files_per_batch))).select("url", "ts")
    panes, clock = Panes(lines, o.table("panes"), ["url"], "10 minutes", "5 seconds"), Clock(spark, o.table("clock"))
    hold_us = duration_micros(delay) + duration_micros(lateness)

    def revise(batch: DataFrame, batch_id: int) -> None:
        _, after = rerank(rankings, panes, clock, batch, batch_id, n, hold_us)
        rankings.merge(after, batch_id)
        after.unpersist()

    run_batches(lines, revise, o.checkpoint(), "append")
    return rankings.read()
