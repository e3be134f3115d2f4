"""Typed inputs and result delivery shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions.time import event_time
from tidemark.sources import sinks
from tidemark.sources.tables import read_table

_EPOCH = {
    "behavior_log": ("epoch_s", "s"),
    "ad_clicks": ("epoch_s", "s"),
    "market_events": ("epoch_ms", "ms"),
    "login_events": ("epoch_s", "s"),
    "order_events": ("epoch_s", "s"),
    "receipts": ("epoch_s", "s"),
}


def with_ts(df: DataFrame, table: str) -> DataFrame:
    """Adds the event time ``ts`` from the table's epoch column."""
    column, unit = _EPOCH[table]
    return df.withColumn("ts", event_time(column, unit))


def events(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A log with its declared schema and event time ``ts``."""
    session.prepare(spark)
    return with_ts(read_table(spark, data_dir, table), table)


def raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, table)


def deliver(
    spark: SparkSession, df: DataFrame, name: str, route_by: str | None = None
) -> DataFrame:
    """Writes ``df`` as the job's result table and returns the table read back.

    With ``route_by``, each value of that column goes to its own folder, in one
    pass. On a cluster without ``spark.checkpoint.dir`` the job fails.
    """
    path = session.work_path(spark, name)
    if route_by:
        return sinks.write_routed(df, path, route_by)
    return sinks.write_table(df, path)


def deliver_side(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Writes a side output (such as warnings) next to a job's main result."""
    sinks.write_table(df, session.work_path(spark, name))

