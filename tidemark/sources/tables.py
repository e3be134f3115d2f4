"""Typed readers for the event logs stored as Parquet tables.

Each log is read with its declared schema, so a file whose columns drift fails
at the scan instead of producing wrong results. Delivery is at least once: a
record may appear again as an exact copy with the same ``seq``.
``distinct_records`` drops such copies; call it after filters and projections
so both reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEHAVIOR_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

ACCESS_LOG = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

AD_CLICKS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

MARKET_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("epoch_ms", T.LongType()),
    ]
)

MARKET_ARRIVALS = T.StructType([*MARKET_EVENTS.fields, T.StructField("arrived_ms", T.LongType())])

LOGIN_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

ORDER_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

RECEIPTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("log", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

PAGE_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("redirect_to", T.StringType()),
        T.StructField("canonical", T.StringType()),
    ]
)

SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG,
    "access_log": ACCESS_LOG,
    "ad_clicks": AD_CLICKS,
    "market_events": MARKET_EVENTS,
    "market_arrivals": MARKET_ARRIVALS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "csv_lines": CSV_LINES,
    "page_fetches": PAGE_FETCHES,
}


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one log of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder (or glob) of Parquet files of one log as a stream.

    New files are picked up as they land; ``files_per_batch`` bounds how many
    files one micro-batch takes.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def tasks_for(df: DataFrame, rows: int = 500_000) -> int:
    """How many tasks share ``df`` at about ``rows`` rows each.

    Spark sizes tasks by compressed bytes, and tens of millions of narrow rows fit
    in the bytes of one task.
    """
    return max(1, -(-df.count() // rows))


def distinct_records(df: DataFrame, key: str | None = "seq", tasks: int | None = None) -> DataFrame:
    """Keep one row per ``key``; copies of a record are exact, so any row will do.

    With ``tasks``, records are dealt out to so many tasks before any is held in
    memory to be compared.

    On a stream this keeps every seen key in state; streams use
    ``streaming.dedup.drop_redeliveries`` instead, which bounds it by event time.
    """
    if key is None:
        return df
    return (df.repartition(tasks, key) if tasks else df).dropDuplicates([key])
