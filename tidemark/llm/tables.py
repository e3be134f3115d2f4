"""Intermediate tables in the cluster's shared folder, and size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import session

BROADCAST_ROWS = 500_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below ``spark.checkpoint.dir`` and returns it read back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks and nothing upstream runs twice.
    """
    path = session.work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Tells rows of one doc_id apart by their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows that a written table of ``(doc_id, key)`` names; ``key`` is their ``text_key``."""
    gone = broadcast_if_small(dropped).alias("gone")
    same = F.col("docs.doc_id").eqNullSafe(F.col("gone.doc_id")) & (text_key(F.col("docs.text")) == F.col("gone.key"))
    return docs.alias("docs").join(gone, same, "left_anti")


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a written table of narrow rows for broadcast if it has at most ``rows``.

    A larger one is left to a shuffled join.
    """
    return F.broadcast(df) if df.count() <= rows else df
