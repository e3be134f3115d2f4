"""Advertising and app-marketing counts, and the daily click cap against click fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros, local_day
from tidemark.operators.ranking import top_n
from tidemark.operators.sequence import nearest, running_count
from tidemark.operators.windows import tumbling_window_end, windowed_count
from tidemark.sources.tables import distinct_records


def ad_clicks_by_province(
    df: DataFrame,
    size: str = "1 hour",
    slide: str = "5 seconds",
    dedup_key: str | None = "seq",
) -> DataFrame:
    """Clicks per province in sliding windows: ``province, window_end, cnt``.

    The province is taken as written; a null province is a group of its own.
    """
    cols = ["province", "ts"] + ([dedup_key] if dedup_key else [])
    clicks = distinct_records(df.select(*cols), dedup_key)
    return windowed_count(clicks, ["province"], "ts", size, slide)


def number_daily_clicks(
    df: DataFrame, utc_offset: str = "+08:00", dedup_key: str = "seq"
) -> DataFrame:
    """Adds ``day`` (local calendar day) and ``click_no``, the click's position
    among its ``(user_id, ad_id, day)`` clicks in ``(ts, seq)`` order.

    A flooding user clicking one ad all day is split into minute buckets by
    ``running_count``, so the numbering never needs the whole group in one task.
    """
    clicks = distinct_records(df, dedup_key).withColumn("day", local_day("ts", utc_offset))
    return running_count(clicks, ["user_id", "ad_id", "day"], "ts", dedup_key, name="click_no")


def _passes(max_clicks: int):
    return (F.col("click_no") == 1) | (F.col("click_no") < max_clicks)


def cap_daily_clicks(
    df: DataFrame, max_clicks: int = 100, utc_offset: str = "+08:00", dedup_key: str = "seq"
) -> DataFrame:
    """Clicks that pass the daily cap, with their input columns plus ``day`` and ``click_no``.

    Clicks 1 to ``max_clicks - 1`` of a (user, ad, local day) pass; the
    ``max_clicks``-th and later are dropped. The first click always passes.
    """
    return number_daily_clicks(df, utc_offset, dedup_key).where(_passes(max_clicks))


def dropped_daily_clicks(
    df: DataFrame, max_clicks: int = 100, utc_offset: str = "+08:00", dedup_key: str = "seq"
) -> DataFrame:
    """The clicks the daily cap drops."""
    return number_daily_clicks(df, utc_offset, dedup_key).where(~_passes(max_clicks))


def blacklist_warnings(
    numbered: DataFrame, max_clicks: int = 100
) -> DataFrame:
    """One warning per (user, ad, local day) at its first dropped click.

    Takes the output of ``number_daily_clicks``; gives ``user_id, ad_id, day, ts``.
    """
    first_dropped = max(max_clicks, 2)
    return numbered.where(F.col("click_no") == first_dropped).select(
        "user_id", "ad_id", "day", "ts"
    )


def valid_ad_clicks_by_province(
    df: DataFrame,
    max_clicks: int = 100,
    size: str = "1 hour",
    slide: str = "5 seconds",
    utc_offset: str = "+08:00",
    dedup_key: str = "seq",
) -> DataFrame:
    """``ad_clicks_by_province`` over the clicks that pass the daily cap."""
    passed = cap_daily_clicks(df, max_clicks, utc_offset, dedup_key)
    return windowed_count(passed.select("province", "ts"), ["province"], "ts", size, slide)


def dropped_clicks_by_province_daily(
    df: DataFrame, max_clicks: int = 100, utc_offset: str = "+08:00", dedup_key: str = "seq"
) -> DataFrame:
    """Per province and local day: clicks the cap dropped and the users they came from.

    Output: ``province, day, dropped, users``.
    """
    dropped = dropped_daily_clicks(df, max_clicks, utc_offset, dedup_key)
    return dropped.groupBy("province", "day").agg(
        F.count(F.lit(1)).alias("dropped"), F.count_distinct("user_id").alias("users")
    )


def hot_ads_by_province(
    df: DataFrame,
    n: int = 3,
    size: str = "1 hour",
    max_clicks: int = 100,
    utc_offset: str = "+08:00",
    dedup_key: str = "seq",
) -> DataFrame:
    """Per province and tumbling window, the ``n`` most clicked ads after the cap.

    Output: ``province, window_end, rank, ad_id, cnt``.
    """
    passed = cap_daily_clicks(df, max_clicks, utc_offset, dedup_key)
    counts = passed.groupBy(
        "province", tumbling_window_end("ts", size).alias("window_end"), "ad_id"
    ).agg(F.count(F.lit(1)).alias("cnt"))
    return top_n(counts, ["province", "window_end"], "ad_id", n)


def channel_behavior_counts(
    df: DataFrame,
    size: str = "1 hour",
    slide: str = "5 seconds",
    dedup_key: str | None = "seq",
) -> DataFrame:
    """Marketing actions per (channel, behaviour) in sliding windows.

    Every behaviour counts; channel and behaviour are taken as written.
    Output: ``channel, behavior, window_end, cnt``.
    """
    cols = ["channel", "behavior", "ts"] + ([dedup_key] if dedup_key else [])
    events = distinct_records(df.select(*cols), dedup_key)
    return windowed_count(events, ["channel", "behavior"], "ts", size, slide)


def with_processing_time(df: DataFrame, column: str = "ts") -> DataFrame:
    """Replaces event time with arrival time: one clock reading per (micro-)batch."""
    return df.withColumn(column, F.current_timestamp())


def credited_purchases(clicks: DataFrame, purchases: DataFrame, within: str = "1 day") -> DataFrame:
    """Every purchase with the ad of its user's last click, at most ``within`` earlier.

    Both logs hold ``user_id, ts, seq``, without repeated records; ``clicks`` also
    ``ad_id``. They are stacked and scanned in time order by user and minute, so
    a user with very many clicks is spread over tasks. Of clicks in one second
    the last one counts, and a click in the second of the purchase comes before
    it. Output: ``seq, user_id, ts, ad_id``; purchases without a click are left out.
    """
    place = lambda kind: F.struct(F.lit(kind).alias("kind"), "seq").alias("place")
    clicked = clicks.select("user_id", "ts", place(0), "ad_id")
    bought = purchases.select("user_id", "ts", place(1), F.lit(None).cast("long").alias("ad_id"))
    is_click = F.col("place.kind") == 0
    found = nearest(clicked.unionByName(bought), ["user_id"], "ts", "place", ["ad_id"], where=is_click, name="click")
    gap = F.unix_micros("ts") - F.unix_micros("click.ts")
    credited = found.where((F.col("place.kind") == 1) & (gap <= duration_micros(within)))
    return credited.select("place.seq", "user_id", "ts", "click.ad_id")


def ad_purchases(clicks: DataFrame, purchases: DataFrame, within: str = "1 day") -> DataFrame:
    """Per ad its clicks and the purchases credited to them: ``ad_id, clicks, purchases``."""
    credited = credited_purchases(clicks, purchases, within).groupBy("ad_id").agg(F.count("*").alias("purchases"))
    per_ad = clicks.groupBy("ad_id").agg(F.count("*").alias("clicks")).join(credited, "ad_id", "left")
    return per_ad.select("ad_id", "clicks", F.coalesce("purchases", F.lit(0)).alias("purchases"))


def channel_installs(df: DataFrame, dedup_key: str = "seq") -> DataFrame:
    """Per channel its clicks, those that a download follows directly, and those that an install follows then.

    ``channel, clicks, downloads, installs``. All of a device's events count as
    neighbours, whatever their channel.
    """
    log = distinct_records(df.select(dedup_key, "user_id", "ts", "channel", "behavior"), dedup_key)
    for name, fields in (("next", ["behavior"]), ("later", ["next"])):
        log = nearest(log, ["user_id"], "ts", dedup_key, fields, "next", name=name)
    downloaded = F.coalesce(F.col("next.behavior") == "DOWNLOAD", F.lit(False))
    return log.where("behavior = 'CLICK'").groupBy("channel").agg(
        F.count("*").alias("clicks"), F.count_if(downloaded).alias("downloads"),
        F.count_if(downloaded & (F.col("later.next.behavior") == "INSTALL")).alias("installs"),
    )
