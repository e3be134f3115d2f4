"""Advertising and app-marketing jobs over the ad click and marketing logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import marketing
from tidemark.operators.windows import windowed_count
from tidemark.plans.common import deliver, deliver_side, events
from tidemark.sources.tables import distinct_records

# Local day of a click: the calendar day at UTC+08:00.
_CLICKS_NUMBERED_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ad_id, province, epoch_s FROM ad_clicks),
n AS (SELECT *, CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day,
             row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400
                                ORDER BY epoch_s, seq) AS click_no FROM c)
"""

AD_CLICKS_BY_PROVINCE_SQL = """
WITH c AS (SELECT DISTINCT seq, province, epoch_s FROM ad_clicks)
SELECT province, make_timestamp((epoch_s - epoch_s % 5 + 5 * k) * 1000000) AS window_end,
       count(*) AS cnt
FROM c, range(1, 721) t(k) GROUP BY ALL
"""

CAPPED_AD_CLICKS_SQL = _CLICKS_NUMBERED_SQL + """
SELECT province, make_timestamp((epoch_s - epoch_s % 5 + 5 * k) * 1000000) AS window_end,
       count(*) AS cnt
FROM n, range(1, 721) t(k) WHERE click_no = 1 OR click_no < 100 GROUP BY ALL
"""

HOT_ADS_BY_PROVINCE_CAPPED_SQL = _CLICKS_NUMBERED_SQL + """
, h AS (SELECT province, make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end,
               ad_id, count(*) AS cnt
        FROM n WHERE click_no = 1 OR click_no < 100 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province, window_end ORDER BY cnt DESC, ad_id)
             AS rank FROM h)
SELECT province, window_end, CAST(rank AS INTEGER) AS rank, ad_id, cnt FROM r WHERE rank <= 3
"""

DROPPED_CLICKS_BY_PROVINCE_DAILY_SQL = _CLICKS_NUMBERED_SQL + """
SELECT province, day, count(*) AS dropped, count(DISTINCT user_id) AS users
FROM n WHERE click_no >= 100 AND click_no <> 1 GROUP BY ALL
"""

CHANNEL_BEHAVIOR_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT seq, channel, behavior, epoch_ms // 1000 AS s FROM market_events)
SELECT channel, behavior, make_timestamp((s - s % 5 + 5 * k) * 1000000) AS window_end,
       count(*) AS cnt
FROM e, range(1, 721) t(k) GROUP BY ALL
"""

AD_PURCHASES_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ad_id, epoch_s FROM ad_clicks),
v AS (SELECT * FROM c QUALIFY row_number() OVER (
        PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) < 100),
b AS (SELECT DISTINCT seq, user_id, epoch_s FROM behavior_log WHERE behavior = 'buy' AND user_id IS NOT NULL),
credited AS (SELECT b.seq, v.ad_id
             FROM b JOIN v ON b.user_id = v.user_id AND v.epoch_s BETWEEN b.epoch_s - 86400 AND b.epoch_s
             QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY v.epoch_s DESC, v.seq DESC) = 1),
p AS (SELECT ad_id, count(*) AS purchases FROM credited GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, coalesce(any_value(purchases), 0) AS purchases
FROM v LEFT JOIN p USING (ad_id) GROUP BY ad_id
"""


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, "ad_clicks")


def ad_clicks_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks per province over the last hour, every 5 seconds, as a table."""
    counts = marketing.ad_clicks_by_province(clicks(spark, data_dir))
    return deliver(spark, counts, "ad_clicks_by_province")


def capped_ad_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks per province after the daily cap per user and ad, every 5 seconds.

    The blacklist warnings (one per capped user, ad and local day, at the
    first dropped click) go to their own output.
    """
    numbered = marketing.number_daily_clicks(clicks(spark, data_dir))
    deliver_side(spark, marketing.blacklist_warnings(numbered), "blacklist_warnings")
    passed = numbered.where((F.col("click_no") == 1) | (F.col("click_no") < 100))
    counts = windowed_count(passed.select("province", "ts"), ["province"], "ts", "1 hour", "5 seconds")
    return deliver(spark, counts, "capped_ad_clicks")


def blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of ``capped_ad_clicks_job``: ``user_id, ad_id, day, ts``."""
    return marketing.blacklist_warnings(marketing.number_daily_clicks(clicks(spark, data_dir)))


def hot_ads_by_province_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and hour, the 3 most clicked ads after the daily cap."""
    return marketing.hot_ads_by_province(clicks(spark, data_dir))


def dropped_clicks_by_province_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and local day, the clicks the cap dropped and their users."""
    return marketing.dropped_clicks_by_province_daily(clicks(spark, data_dir))


def market(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, "market_events")


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing actions per channel and behaviour over the last hour, every 5
    seconds, on the events' own times."""
    return marketing.channel_behavior_counts(market(spark, data_dir))


def channel_behavior_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing actions per channel and behaviour over the last hour, every 5
    seconds, timed by arrival: the whole table arrives at one instant."""
    arrived = marketing.with_processing_time(market(spark, data_dir))
    return marketing.channel_behavior_counts(arrived)


def ad_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad its valid clicks and the purchases within a day after them, to see which ads sell.

    Clicks beyond the daily cap don't count. A purchase is credited to the ad
    that its buyer clicked last.
    """
    bought = events(spark, data_dir, "behavior_log").where("behavior = 'buy' AND user_id IS NOT NULL")
    bought = distinct_records(bought.select("seq", "user_id", "ts"))
    valid = marketing.cap_daily_clicks(clicks(spark, data_dir))
    return deliver(spark, marketing.ad_purchases(valid, bought), "ad_purchases")


CHANNEL_INSTALLS_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, behavior, channel, epoch_ms FROM market_events),
n AS (SELECT *, lead(behavior) OVER w AS second, lead(behavior, 2) OVER w AS third
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY epoch_ms, seq))
SELECT channel, count(*) AS clicks, count(*) FILTER (WHERE second = 'DOWNLOAD') AS downloads,
       count(*) FILTER (WHERE second = 'DOWNLOAD' AND third = 'INSTALL') AS installs
FROM n WHERE behavior = 'CLICK' GROUP BY channel
"""


def channel_installs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, how many clicks led straight to a download and on to an install on the same device."""
    return deliver(spark, marketing.channel_installs(market(spark, data_dir)), "channel_installs")
