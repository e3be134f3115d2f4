"""Shop traffic: item and category rankings, page views and unique visitors.

Every operator takes the behaviour log (``seq, user_id, item_id, category_id,
behavior, ts``) and filters, projects and drops redelivered copies itself, in
that order, so the filter and the column list reach the Parquet scan before
the one shuffle that removes copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import bitmap_offset
from tidemark.functions.time import duration_micros, local_day, micros
from tidemark.operators.ranking import top_n
from tidemark.operators.sequence import running_count
from tidemark.operators.windows import tumbling_window_end, windowed_count
from tidemark.sources.tables import distinct_records, tasks_for

VIEW = "pv"


def views(df: DataFrame, behavior: str = "behavior") -> DataFrame:
    """Page views: rows whose behaviour is exactly ``'pv'`` (case and spaces matter)."""
    return df.where(F.col(behavior) == F.lit(VIEW))


def visits(df: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Each visitor's records, of any behaviour, split where they pause for longer than ``pause``.

    Times are whole seconds; the session window closes half a second after
    ``pause``, so a gap of exactly ``pause`` stays within a visit. Rows without a visitor are
    left out. Output: ``user_id, start_ts, end_ts, events, views, buys``.
    """
    records = distinct_records(df.where(F.col("user_id").isNotNull()).select("user_id", "behavior", "ts", "seq"))
    gap = f"{duration_micros(pause) + 500_000} microseconds"
    return (
        records.groupBy("user_id", F.session_window("ts", gap))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("behavior") == VIEW).alias("views"),
            F.count_if(F.col("behavior") == "buy").alias("buys"),
        )
        .drop("session_window")
    )


def item_view_counts(
    df: DataFrame,
    size: str = "1 hour",
    slide: str = "5 minutes",
    dedup_key: str | None = "seq",
    not_before: Column | str | None = None,
) -> DataFrame:
    """Views per item in sliding windows: ``item_id, window_end, cnt``."""
    cols = ["item_id", "ts"] + ([dedup_key] if dedup_key else [])
    v = views(df).select(*cols)
    tasks = tasks_for(v)
    v = distinct_records(v, dedup_key, tasks)
    if not_before is not None:
        v = v.withColumn("_nb", F.col(not_before) if isinstance(not_before, str) else not_before)
    return windowed_count(
        v, ["item_id"], "ts", size, slide, not_before="_nb" if not_before is not None else None, tasks=tasks
    )


def hot_items(
    df: DataFrame,
    n: int = 5,
    size: str = "1 hour",
    slide: str = "5 minutes",
    dedup_key: str | None = "seq",
) -> DataFrame:
    """The ``n`` most viewed items per sliding window: ``window_end, rank, item_id, cnt``."""
    counts = item_view_counts(df, size, slide, dedup_key)
    return top_n(counts, ["window_end"], "item_id", n, few_groups=True)


def hot_items_by_category(
    df: DataFrame,
    n: int = 5,
    size: str = "1 hour",
    slide: str = "5 minutes",
    dedup_key: str | None = "seq",
) -> DataFrame:
    """Top ``n`` items within each category and window.

    Each view counts under the category on its own row, so an item listed in
    two categories competes in both. Output: ``category_id, window_end, rank,
    item_id, cnt``.

    The views that a category's windows of some hours cover are dealt to one task,
    which counts and ranks them. The counts, many times the views, so never move.
    """
    cols = ["category_id", "item_id", "ts"] + ([dedup_key] if dedup_key else [])
    v = views(df).where(F.col("category_id").isNotNull()).select(*cols)
    tasks = tasks_for(v, 250_000)
    size_us = duration_micros(size)
    span = F.lit(2 * size_us)
    first, last = F.floor(micros("ts") / span), F.floor((micros("ts") + F.lit(size_us)) / span)
    dealt = distinct_records(v, dedup_key, tasks).select(
        "category_id", "item_id", "ts", F.explode(F.array_distinct(F.array(first, last))).alias("_span")
    )
    dealt = dealt.repartition(tasks, "category_id", "_span")
    counts = windowed_count(dealt, ["category_id", "_span", "item_id"], "ts", size, slide)
    whole = counts.where(F.floor(micros("window_end") / span) == F.col("_span"))
    return top_n(whole, ["category_id", "_span", "window_end"], "item_id", n).drop("_span")


def hot_categories(
    df: DataFrame,
    n: int = 5,
    size: str = "1 hour",
    slide: str = "5 minutes",
    dedup_key: str | None = "seq",
) -> DataFrame:
    """The ``n`` most viewed categories per window: ``window_end, rank, category_id, cnt``."""
    cols = ["category_id", "ts"] + ([dedup_key] if dedup_key else [])
    v = views(df).where(F.col("category_id").isNotNull()).select(*cols)
    counts = windowed_count(distinct_records(v, dedup_key), ["category_id"], "ts", size, slide)
    return top_n(counts, ["window_end"], "category_id", n)


def page_views(
    df: DataFrame, size: str = "1 hour", dedup_key: str | None = "seq"
) -> DataFrame:
    """Views per tumbling window: ``window_end, pv``."""
    cols = ["ts"] + ([dedup_key] if dedup_key else [])
    v = distinct_records(views(df).select(*cols), dedup_key)
    return windowed_count(v, [], "ts", size, count_col="pv")


def page_views_salted(
    df: DataFrame,
    size: str = "1 hour",
    salts: int = 8,
    dedup_key: str = "seq",
) -> DataFrame:
    """Views per tumbling window, counted in ``salts`` partial counts per window first.

    The salt is a hash of the record key, so it is stable under task retries
    and the result never depends on partitioning; it always equals
    ``page_views``.
    """
    v = distinct_records(views(df).select(dedup_key, "ts"), dedup_key)
    partial = v.groupBy(
        F.pmod(F.xxhash64(dedup_key), F.lit(salts)).alias("_salt"),
        tumbling_window_end("ts", size).alias("window_end"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy("window_end").agg(F.sum("_n").alias("pv"))


def unique_visitors(
    df: DataFrame, size: str = "1 hour", dedup_key: str | None = "seq"
) -> DataFrame:
    """Exact distinct non-null users among each window's views: ``window_end, uv``.

    A window whose views all lack a user still appears, with ``uv`` 0.
    """
    v = views(df).select("user_id", "ts")
    return v.groupBy(tumbling_window_end("ts", size).alias("window_end")).agg(
        F.count_distinct("user_id").alias("uv")
    )


def page_views_and_visitors(
    df: DataFrame, size: str = "1 hour", dedup_key: str = "seq"
) -> DataFrame:
    """Views and exact unique visitors side by side: ``window_end, pv, uv``.

    Each visitor's views of a window are counted first, in tasks sized by the
    views; those without a visitor are dealt out by their record key.
    """
    v = views(df).select(dedup_key, "user_id", "ts")
    tasks = tasks_for(v)
    nobody = F.when(F.col("user_id").isNull(), F.col(dedup_key)).alias("_nobody")
    visitor = ["window_end", "user_id", "_nobody"]
    v = distinct_records(v, dedup_key, tasks).select(tumbling_window_end("ts", size).alias("window_end"), "user_id", nobody)
    visitors = v.repartition(tasks, *visitor).groupBy(*visitor).agg(F.count(F.lit(1)).alias("_n"))
    return visitors.groupBy("window_end").agg(F.sum("_n").alias("pv"), F.count("user_id").alias("uv"))


def _identified_views(df: DataFrame, cols: list[str]) -> DataFrame:
    return views(df).where(F.col("user_id").isNotNull()).select(*cols)


def unique_visitors_approx(
    df: DataFrame,
    size: str = "1 hour",
    method: str = "bitmap",
    bits: int = 30,
    rsd: float = 0.02,
) -> DataFrame:
    """Approximate unique visitors per tumbling window: ``window_end, uv``.

    ``method='bitmap'`` counts the distinct one-hash offsets of the visitors
    (see ``functions.hashing.bitmap_offset``): a bitmap of ``2**bits`` bits,
    built as Spark's 32768-bit bucket bitmaps so each group holds only the
    buckets it touches. Colliding ids count once, so it can only undercount.
    ``method='hll'`` uses a HyperLogLog++ sketch of relative error ``rsd``.
    Both ignore row order, partitioning and redelivered copies.
    """
    v = _identified_views(df, ["user_id", "ts"]).withColumn(
        "window_end", tumbling_window_end("ts", size)
    )
    if method == "hll":
        return v.groupBy("window_end").agg(
            F.approx_count_distinct("user_id", rsd).alias("uv")
        )
    if method != "bitmap":
        raise ValueError("method must be 'bitmap' or 'hll'")
    off = bitmap_offset("user_id", bits)
    buckets = v.groupBy(
        "window_end", F.bitmap_bucket_number(off).alias("_bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(off)).alias("_bits"))
    return buckets.groupBy("window_end").agg(
        F.sum(F.bitmap_count("_bits")).alias("uv")
    )


def bitmap_undercount(df: DataFrame, size: str = "1 hour", bits: int = 30) -> DataFrame:
    """Exact against bitmap unique visitors: ``window_end, uv_exact, uv_bitmap, lost``."""
    v = _identified_views(df, ["user_id", "ts"]).withColumn(
        "window_end", tumbling_window_end("ts", size)
    )
    exact = v.groupBy("window_end").agg(F.count_distinct("user_id").alias("uv_exact"))
    approx = unique_visitors_approx(df, size, "bitmap", bits).withColumnRenamed(
        "uv", "uv_bitmap"
    )
    return exact.join(approx, "window_end").select(
        "window_end",
        "uv_exact",
        "uv_bitmap",
        (F.col("uv_exact") - F.col("uv_bitmap")).alias("lost"),
    )


def running_unique_visitors(
    df: DataFrame,
    size: str = "1 hour",
    bits: int = 30,
    dedup_key: str = "seq",
) -> DataFrame:
    """The window's bitmap unique visitors so far, after every view.

    Output: ``seq, window_end, ts, uv`` with one row per distinct view; views
    are ordered by ``(ts, seq)`` within their window. A view adds to ``uv``
    exactly when it is the first of its window to set its offset, and ``uv``
    is the running count of those first views.
    """
    v = distinct_records(_identified_views(df, [dedup_key, "user_id", "ts"]), dedup_key)
    v = v.select(
        dedup_key,
        "ts",
        tumbling_window_end("ts", size).alias("window_end"),
        bitmap_offset("user_id", bits).alias("_off"),
    )
    # The first view per (window, offset) is found with a combinable min, so a
    # very active visitor never lands whole in one task; it is joined back on
    # the unique record key.
    firsts = v.groupBy("window_end", "_off").agg(
        F.min(F.struct("ts", dedup_key)).alias("_first")
    ).select(F.col(f"_first.{dedup_key}").alias(dedup_key), F.lit(1).alias("_new"))
    flagged = v.join(firsts, dedup_key, "left").withColumn(
        "_new", F.coalesce("_new", F.lit(0))
    )
    out = running_count(flagged, ["window_end"], "ts", dedup_key, weight="_new", name="uv")
    return out.select(dedup_key, "window_end", "ts", "uv")


def purchase_funnel(df: DataFrame, dedup_key: str = "seq") -> DataFrame:
    """Per item its viewers, those who then put it in the cart, and those who then bought it.

    ``item_id, viewers, carters, buyers``, for items with a viewer. A visitor
    got to the cart if their last cart comes after their first view, and bought
    if a cart lies between their first view and their last purchase. These ends
    combine in parts, so no visitor's records are gathered; only carts are
    looked at again.
    """
    log = distinct_records(df.where("user_id IS NOT NULL").select(dedup_key, "user_id", "item_id", "behavior", "ts"), dedup_key)
    at, pair = F.struct("ts", dedup_key), ["user_id", "item_id"]
    of = lambda kind: F.when(F.col("behavior") == kind, at)
    ends = log.where(F.col("behavior").isin("pv", "buy")).groupBy(*pair).agg(
        F.min(of("pv")).alias("viewed"), F.max(of("buy")).alias("bought")
    ).where(F.col("viewed").isNotNull())
    carts = log.where(F.col("behavior") == "cart").select(*pair, at.alias("cart")).join(ends, pair)
    carts = carts.where(F.col("cart") > F.col("viewed")).groupBy(*pair).agg(
        F.max(F.coalesce(F.col("bought") > F.col("cart"), F.lit(False))).alias("buyer")
    )
    visitors = ends.join(carts, pair, "left")
    return visitors.groupBy("item_id").agg(
        F.count("*").alias("viewers"), F.count("buyer").alias("carters"), F.count_if("buyer").alias("buyers")
    )


def visitor_retention(df: DataFrame, utc_offset: str = "+08:00") -> DataFrame:
    """Of the visitors who first came on a day, how many were active on it and on each later day.

    ``first_day, days_later, visitors``. A visitor's days are few and are kept
    as a set, so one shuffle on the visitor does. Records without a visitor
    and those of a clock that was reset to 0 are left out.
    """
    active = df.where((F.col("user_id").isNotNull()) & (F.unix_seconds("ts") != 0))
    days = active.groupBy("user_id").agg(F.collect_set(local_day("ts", utc_offset)).alias("days"))
    visits = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    later = F.datediff("day", "first_day").alias("days_later")
    return visits.groupBy("first_day", later).agg(F.count("*").alias("visitors"))


def bought_together(df: DataFrame, n: int = 5, shares: int = 8) -> DataFrame:
    """For each item, the ``n`` others that most of its buyers also bought.

    ``item_id, rank, other_item_id, visitors``, ties to the smaller item. Each
    pair of items is counted once, in parts before the shuffle, and serves both
    rankings. A buyer's purchases are dealt into ``shares``, each paired with
    the whole in a task of its own. The work grows with the square of what one
    visitor bought.
    """
    bought = df.where("behavior = 'buy' AND user_id IS NOT NULL").select("user_id", "item_id").distinct()
    share = F.pmod(F.xxhash64("item_id"), F.lit(shares)).cast("int")
    others = bought.select(
        "user_id", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.col("item_id").alias("other_item_id")
    )
    pairs = bought.withColumn("share", share).join(others, ["user_id", "share"]).where("item_id < other_item_id")
    counts = pairs.groupBy("item_id", "other_item_id").agg(F.count("*").alias("visitors"))
    both = F.array(
        F.struct("item_id", "other_item_id"), F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"))
    )
    return top_n(counts.select(F.inline(both), "visitors"), ["item_id"], "other_item_id", n, count_col="visitors")
