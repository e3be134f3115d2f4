"""Exact deduplication by full content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import text_key, without, written

SALTS = 16


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Finds the copies of every document: ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    Documents are copies if their normalised texts are identical. The row with
    the smallest doc_id of a group stays (``kept``); a null doc_id is never
    smaller than another. There is one output row per input row, and of rows
    that repeat the kept doc_id all are marked as kept.

    Copies are combined three times: within each task, within ``salts`` parts
    of a digest, and over the parts. The text itself is part of the grouping
    key each time, so only identical texts combine, and a digest shared by any
    number of copies reaches the last step as ``salts`` rows at most. The ids
    then find their group by two digests, without moving texts again.
    """
    return _found(docs, salts).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def _found(docs: DataFrame, salts: int) -> DataFrame:
    read = docs.select("doc_id", text_key(F.col("text")).alias("key"), normalised(F.col("text")).alias("text"))
    keys = read.withColumns({"digest": F.unhex(F.sha2("text", 256)), "second": F.xxhash64("text")})
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    parts = keys.groupBy("digest", "second", "text", salt).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = (
        parts.groupBy("digest", "second", "text")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .drop("text")
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return keys.drop("text").join(groups, ["digest", "second"]).withColumn("kept", kept)


def without_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row of every group of copies, the one of the smallest doc_id."""
    found = written(_found(docs, salts).select("doc_id", "key", "digest", "kept"), "copies")
    repeated = found.where("kept").groupBy("doc_id", "digest").count().where("count > 1")
    if not repeated.isEmpty():
        column = "normalised " + " ".join(docs.columns)
        docs = docs.withColumn(column, normalised(F.col("text"))).dropDuplicates(["doc_id", column]).drop(column)
    return without(docs, written(found.where(~F.col("kept")).select("doc_id", "key"), "dropped-copies"))
