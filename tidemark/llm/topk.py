"""Exact top-k search by inner product over integer vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE = 4096
FAN_IN = 16
#: Queries of a tile that are scored at once; this bounds a task's memory.
ROWS = 256


def scaled(table: DataFrame, id_column: str, vector_column: str, factor: float = 256.0) -> DataFrame:
    """``(vec_id, vector)`` with every component x turned into floor(factor * x).

    Rows without an id, without a vector, or with a null or non-finite
    component are left out, as are repeated rows. Different vectors may share an
    id. Components are held within the range of a long.
    """
    x = F.col(vector_column).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * F.lit(factor)).cast("bigint"))
    valid = table.where(F.col(id_column).isNotNull() & x.isNotNull() & finite)
    return valid.select(F.col(id_column).cast("bigint").alias("vec_id"), whole.alias("vector")).distinct()


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, tile: int = TILE) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs are ``(vec_id, vector)`` as ``scaled`` returns them. The result
    is ``(query_id, rank, vec_id, score)``: ties go to the smaller vec_id, a
    query never finds its own id, and it gets fewer rows where there are fewer
    candidates. Different vectors of one id are queries and candidates each for
    themselves, so an id may have several lists, and stand twice in one. Vectors of different lengths have no score together. Scores
    beyond the range of a long are held at its ends.

    Queries and candidates are dealt into blocks of about ``tile`` rows. Every
    pair of blocks is one matrix product that keeps its k best per query, and
    the lists are merged ``FAN_IN`` at a time.
    """
    blocks = max(1, math.ceil(queries.count() / tile))
    shards = max(1, math.ceil(candidates.count() / tile))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    left = queries.select(
        F.size("vector").alias("size"), own.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "vec_id",
        F.xxhash64("vector").alias("query"), "vector",
    )
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    right = candidates.select(
        F.size("vector").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), own.alias("shard"),
        F.col("vec_id").alias("candidate"), F.col("vector").alias("of_candidate"),
    )
    cell = ["size", "block", "shard"]

    def best_of_tile(key: tuple, q: pa.Table, c: pa.Table) -> pa.Table:
        return _best_of_tile(int(key[2].as_py()), q, c, k)

    lists = (
        left.groupBy(*cell)
        .cogroup(right.groupBy(*cell))
        .applyInArrow(best_of_tile, "query_id long, query long, part int, vec_id long, score long")
    )
    while shards > FAN_IN:
        shards = math.ceil(shards / FAN_IN)
        lists = _merged(lists.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")), ["query_id", "query", "part"], k)
    return _merged(lists, ["query_id", "query"], k).select("query_id", "rank", "vec_id", "score")


def _merged(lists: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(flat) else np.zeros((len(vectors), 0), np.int64)


def _best_of_tile(part: int, queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    schema = pa.schema([("query_id", pa.int64()), ("query", pa.int64()), ("part", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
    if len(queries) == 0 or len(candidates) == 0:
        return schema.empty_table()
    candidates = candidates.sort_by("candidate")
    ids, c = candidates["candidate"].to_numpy(), _matrix(candidates["of_candidate"])
    found = []
    for start in range(0, len(queries), ROWS):
        some = queries.slice(start, ROWS)
        query_ids = some["vec_id"].to_numpy()
        scores = _products(_matrix(some["vector"]), c)
        rows, columns = np.nonzero(_selected(scores, ids[None, :] != query_ids[:, None], k))
        values = [query_ids[rows], some["query"].to_numpy()[rows], np.full(len(rows), part, np.int32), ids[columns], scores[rows, columns]]
        found.append(pa.table(values, schema=schema))
    return pa.concat_tables(found)


def _products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products as longs: by floating point where that is exact, else by Python's integers."""
    if q.shape[1] == 0:
        return np.zeros((len(q), len(c)), np.int64)
    most = int(np.abs(q.astype(float)).max()) * int(np.abs(c.astype(float)).max()) * q.shape[1]
    if most < 2**53:
        return (q.astype(float) @ c.astype(float).T).astype(np.int64)
    bounds = np.iinfo(np.int64)
    return np.clip(q.astype(object) @ c.astype(object).T, bounds.min, bounds.max).astype(np.int64)


def _selected(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Marks each row's k best allowed scores, the leftmost first among equals."""
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    if held.shape[1] <= k:
        return allowed
    least = np.partition(held, held.shape[1] - k, axis=1)[:, [held.shape[1] - k]]
    above, equal = held > least, (held == least) & allowed
    return above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
