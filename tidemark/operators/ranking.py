"""Top-N per group and ranking changelogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _contenders(counts: DataFrame, group_cols: list[str], key: str, n: int, count_col: str) -> DataFrame:
    """The rows of ``counts`` that can be among the ``n`` largest of their group, ties included.

    The keys are dealt into shares. The best counts of ``n`` shares belong to ``n``
    different keys, so no row below all of them gets a rank.
    """
    share = F.pmod(F.xxhash64(key), F.lit(16 * n)).alias("_share")
    best = counts.groupBy(*group_cols, share).agg(F.max(count_col).alias("_best"))
    nth = F.get(F.sort_array(F.collect_list("_best"), asc=False), F.lit(n - 1))
    least = best.groupBy(*group_cols).agg(F.coalesce(nth, F.lit(0)).alias("_least"))
    return counts.join(F.broadcast(least), group_cols).where(F.col(count_col) >= F.col("_least")).drop("_least")


def top_n(
    counts: DataFrame,
    group_cols: list[str],
    key: str,
    n: int = 5,
    count_col: str = "cnt",
    rank_col: str = "rank",
    few_groups: bool = False,
) -> DataFrame:
    """The ``n`` largest counts of each group, ranked 1..n without gaps.

    Order is count descending, then ``key`` ascending, so ties are stable.
    Spark plans this as a partial window group limit before the shuffle, so
    only ``n`` rows per group and partition move. That limit sorts all counts;
    with ``few_groups``, for groups without nulls that fit in memory, such as
    windows, counts too small for any rank are left out before.
    """
    if few_groups:
        counts = _contenders(counts, group_cols, key, n, count_col)
    w = Window.partitionBy(*group_cols).orderBy(
        F.col(count_col).desc(), F.col(key).asc()
    )
    return (
        counts.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= n)
        .select(*group_cols, rank_col, key, count_col)
    )


def ranking_changelog(
    previous: DataFrame, current: DataFrame, key_cols: list[str] | None = None
) -> DataFrame:
    """Retractions (``is_add`` false) and additions turning ``previous`` into ``current``.

    Both rankings hold one row per ``key_cols`` (default ``window_end, rank``).
    Positions whose row changed give a retraction of the old row and an
    addition of the new one; unchanged positions give nothing. Both rankings
    are stacked and grouped by position, one shuffle on the position, so each
    window's rows meet in one task; a ranking holds only the top rows of a
    window, so that task stays small.
    """
    key_cols = key_cols or ["window_end", "rank"]
    cols = previous.columns
    values = [c for c in cols if c not in key_cols]
    row_type = previous.select(F.struct(*values).alias("_r")).schema["_r"].dataType
    none = F.lit(None).cast(row_type)
    stacked = previous.select(
        *key_cols, F.struct(*values).alias("_old"), none.alias("_new")
    ).unionByName(current.select(*key_cols, none.alias("_old"), F.struct(*values).alias("_new")))
    # Each side holds at most one row per position; max keeps it.
    sides = stacked.groupBy(*key_cols).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    changed = sides.where(~F.col("_old").eqNullSafe(F.col("_new")))

    def row(is_add: bool, side: str) -> Column:
        fields = [F.col(f"{side}.{c}").alias(c) for c in values]
        return F.when(
            F.col(side).isNotNull(),
            F.struct(F.lit(is_add).alias("is_add"), *[F.col(k) for k in key_cols], *fields),
        )

    # One pass over the changed positions emits both the retraction and the
    # addition.
    both = F.array(row(False, "_old"), row(True, "_new"))
    out = changed.select(F.explode(both).alias("_r")).where(F.col("_r").isNotNull())
    return out.select(*[F.col(f"_r.{c}").alias(c) for c in ["is_add", *cols]])
