"""Result sinks: plain tables, routed outputs and upserted window metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_routed(df: DataFrame, path: str, by: str = "status") -> DataFrame:
    """Delivers a result and its side outputs to separate folders in one pass.

    Each value of ``by`` lands in ``path/<by>=<value>``, so every output can be
    read, replaced or shipped on its own. Returns the whole result read back,
    with the columns in their original order.
    """
    cols = df.columns
    df.write.mode("overwrite").partitionBy(by).parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*cols)


def read_route(spark, path: str, by: str, value: str) -> DataFrame:
    """One routed output written by ``write_routed``."""
    return spark.read.parquet(f"{path}/{by}={value}")


def upsert_window_metrics(
    updates: DataFrame, path: str, keys: list[str], version: str, batch_id: int
) -> None:
    """Stores one batch of metric updates under its own ``batch_id`` folder.

    Rewriting a batch replaces only its own folder, so a retried or replayed
    batch never counts twice. ``read_window_metrics`` keeps, per key, the value
    of the latest version.
    """
    (
        updates.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .parquet(f"{path}/batch_id={batch_id}")
    )


def read_window_metrics(
    spark, path: str, keys: list[str], value_cols: list[str], version: str
) -> DataFrame:
    """The latest value per key of a metrics table built by ``upsert_window_metrics``."""
    df = spark.read.parquet(path)
    order = F.struct(F.col(version), F.col("batch_id"))
    latest = df.groupBy(*keys).agg(
        *[F.max_by(F.col(c), order).alias(c) for c in value_cols]
    )
    return latest
