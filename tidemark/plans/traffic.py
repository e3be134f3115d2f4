"""Shop traffic jobs over the behaviour log and the web access log.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (DuckDB dialect); the tests compare each job with its statement.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.operators import traffic
from tidemark.operators.patterns import match_followed_by
from tidemark.operators.ranking import ranking_changelog, top_n
from tidemark.operators.sequence import prior_max
from tidemark.operators.windows import windowed_count
from tidemark.plans.common import deliver, events, raw
from tidemark.sources.access import parse_access_log, quarantine_access_log, requests
from tidemark.sources.merged import MergedTable
from tidemark.sources.tables import distinct_records, tasks_for

# --- behaviour log --------------------------------------------------------

ITEM_VIEW_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT seq, item_id, epoch_s FROM behavior_log WHERE behavior = 'pv')
SELECT item_id, make_timestamp((epoch_s - epoch_s % 300 + 300 * k) * 1000000) AS window_end,
       count(*) AS cnt
FROM v, range(1, 13) t(k)
GROUP BY ALL
"""

HOT_ITEMS_SQL = f"""
WITH c AS ({ITEM_VIEW_COUNTS_SQL}),
r AS (SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)
             AS rank, item_id, cnt FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM r WHERE rank <= 5
"""

HOT_ITEMS_BY_CATEGORY_SQL = """
WITH v AS (SELECT DISTINCT seq, category_id, item_id, epoch_s FROM behavior_log
           WHERE behavior = 'pv' AND category_id IS NOT NULL),
c AS (SELECT category_id, item_id,
             make_timestamp((epoch_s - epoch_s % 300 + 300 * k) * 1000000) AS window_end,
             count(*) AS cnt
      FROM v, range(1, 13) t(k) GROUP BY ALL),
r AS (SELECT category_id, window_end, item_id, cnt,
             row_number() OVER (PARTITION BY category_id, window_end
                                ORDER BY cnt DESC, item_id) AS rank FROM c)
SELECT category_id, window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM r WHERE rank <= 5
"""

HOT_CATEGORIES_SQL = """
WITH v AS (SELECT DISTINCT seq, category_id, epoch_s FROM behavior_log
           WHERE behavior = 'pv' AND category_id IS NOT NULL),
c AS (SELECT category_id,
             make_timestamp((epoch_s - epoch_s % 300 + 300 * k) * 1000000) AS window_end,
             count(*) AS cnt
      FROM v, range(1, 13) t(k) GROUP BY ALL),
r AS (SELECT window_end, category_id, cnt,
             row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS rank
      FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, category_id, cnt FROM r WHERE rank <= 5
"""

HOURLY_PAGE_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT seq, epoch_s FROM behavior_log WHERE behavior = 'pv')
SELECT make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end, count(*) AS pv
FROM v GROUP BY ALL
"""

HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL
"""

HOURLY_PV_UV_SQL = """
WITH v AS (SELECT DISTINCT seq, user_id, epoch_s FROM behavior_log WHERE behavior = 'pv')
SELECT make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM v GROUP BY ALL
"""

# The bitmap offset of a visitor: h = (32 * h + code(c)) mod 2^30 over the
# characters of its decimal id, from h = 0.
_OFFSET_SQL = """list_reduce(list_transform(split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT),
                 lambda h, c: (h * 32 + c) % 1073741824, 0::BIGINT)"""

UV_BITMAP_UNDERCOUNT_SQL = f"""
WITH v AS (SELECT user_id, {_OFFSET_SQL} AS off,
                  make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end
           FROM behavior_log WHERE behavior = 'pv' AND user_id IS NOT NULL)
SELECT window_end, count(DISTINCT user_id) AS uv_exact, count(DISTINCT off) AS uv_bitmap,
       count(DISTINCT user_id) - count(DISTINCT off) AS lost
FROM v GROUP BY ALL
"""

RUNNING_UNIQUE_VISITORS_SQL = f"""
WITH v AS (SELECT {_OFFSET_SQL} AS off,
                  make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end
           FROM behavior_log WHERE behavior = 'pv' AND user_id IS NOT NULL)
SELECT window_end, count(DISTINCT off) AS uv FROM v GROUP BY ALL
"""

RUNNING_UNIQUE_VISITORS_PER_EVENT_SQL = f"""
WITH v AS (SELECT DISTINCT seq, epoch_s, {_OFFSET_SQL} AS off FROM behavior_log
           WHERE behavior = 'pv' AND user_id IS NOT NULL),
h AS (SELECT seq, epoch_s, off, epoch_s - epoch_s % 3600 + 3600 AS end_s FROM v),
f AS (SELECT *, row_number() OVER (PARTITION BY end_s, off ORDER BY epoch_s, seq) = 1 AS new FROM h)
SELECT seq, make_timestamp(end_s * 1000000) AS window_end, make_timestamp(epoch_s * 1000000) AS ts,
       CAST(sum(CASE WHEN new THEN 1 ELSE 0 END) OVER (PARTITION BY end_s ORDER BY epoch_s, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS uv
FROM f
"""

CART_THEN_BUY_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, item_id, behavior, epoch_s FROM behavior_log
           WHERE user_id IS NOT NULL AND behavior IN ('cart', 'buy')),
n AS (SELECT *, first_value(CASE WHEN behavior = 'buy' THEN epoch_s END IGNORE NULLS)
             OVER (PARTITION BY user_id, item_id ORDER BY epoch_s, seq
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS buy_s FROM e)
SELECT seq AS cart_seq, user_id, item_id, make_timestamp(epoch_s * 1000000) AS cart_ts,
       CASE WHEN buy_s - epoch_s < 900 THEN make_timestamp(buy_s * 1000000) END AS buy_ts,
       CASE WHEN buy_s - epoch_s < 900 THEN 'matched' ELSE 'timeout' END AS status
FROM n WHERE behavior = 'cart'
"""

HOT_ITEMS_CHANGELOG_SQL = """
WITH v AS (SELECT DISTINCT seq, item_id, epoch_s FROM behavior_log WHERE behavior = 'pv'),
p AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior FROM v),
w AS (SELECT item_id, prior, epoch_s - epoch_s % 300 + 300 * k AS end_s FROM p, range(1, 13) t(k)),
cur AS (SELECT end_s, item_id, count(*) AS cnt FROM w GROUP BY ALL),
prev AS (SELECT end_s, item_id, count(*) AS cnt FROM w
         WHERE prior IS NULL OR prior < end_s GROUP BY ALL),
rc AS (SELECT end_s, item_id, cnt, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id)
              AS rank FROM cur),
rp AS (SELECT end_s, item_id, cnt, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id)
              AS rank FROM prev),
a AS (SELECT end_s, rank, item_id, cnt FROM rc WHERE rank <= 5),
b AS (SELECT end_s, rank, item_id, cnt FROM rp WHERE rank <= 5),
d AS ((SELECT false AS is_add, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a))
      UNION ALL (SELECT true AS is_add, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)))
SELECT is_add, make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank,
       item_id, cnt FROM d
"""


def behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, "behavior_log")


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item over the last hour, every 5 minutes, for every viewed item."""
    return traffic.item_view_counts(behavior(spark, data_dir))


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, the 5 most viewed items of the last hour, as a ranking table."""
    ranking = traffic.hot_items(behavior(spark, data_dir))
    return deliver(spark, ranking, "hot_items")


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, the 5 most viewed items of the last hour within each category."""
    return traffic.hot_items_by_category(behavior(spark, data_dir))


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, the 5 most viewed categories of the last hour."""
    return traffic.hot_categories(behavior(spark, data_dir))


def hourly_page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour, as an hourly table."""
    return deliver(spark, traffic.page_views(behavior(spark, data_dir)), "hourly_page_views")


def hourly_page_views_salted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour, each busy hour split into 8 partial counts first."""
    pv = traffic.page_views_salted(behavior(spark, data_dir))
    return deliver(spark, pv, "hourly_page_views_salted")


def hourly_unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per hour among page views, as an hourly table."""
    uv = traffic.unique_visitors(behavior(spark, data_dir))
    return deliver(spark, uv, "hourly_unique_visitors")


def hourly_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact unique visitors side by side per hour."""
    return traffic.page_views_and_visitors(behavior(spark, data_dir))


def unique_visitors_hll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per hour in bounded memory (HyperLogLog++)."""
    return traffic.unique_visitors_approx(behavior(spark, data_dir), method="hll")


def uv_bitmap_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how many visitors the one-hash bitmap loses against the exact count."""
    return traffic.bitmap_undercount(behavior(spark, data_dir))


def running_unique_visitors_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every page view, the bitmap estimate of the hour's visitors so far."""
    return traffic.running_unique_visitors(behavior(spark, data_dir))


def running_unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitmap unique visitors per hour, updated after every view; the latest value per hour.

    The per-view running values are reduced to the newest one per hour, which
    is the hour's whole bitmap count. They are merged into a table that belongs
    to the log's folder: run again, the job finds it and replaces the hours
    that have changed, so nothing counts twice.
    """
    name = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    return keep_unique_visitors(spark, data_dir, f"{session.checkpoint_root(spark)}/unique_visitors/{name}")


def keep_unique_visitors(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Merges the hourly bitmap visitor counts of a log into the table at ``table``; returns the table."""
    running = traffic.running_unique_visitors(behavior(spark, data_dir))
    latest = running.groupBy("window_end").agg(F.max_by("uv", F.struct("ts", "seq")).alias("uv"))
    hours = MergedTable(spark, table, "window_end timestamp, uv long", ["window_end"], "date(window_end)")
    new = latest.join(hours.read(), ["window_end", "uv"], "left_anti").persist()
    hours.merge(new)
    new.unpersist()
    return hours.read()


def hot_items_sql_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot item ranking stated in SQL over a registered view, written as a
    changelog; returns the written changelog's net content, which is the ranking."""
    from tidemark.plans.sql_ranking import hot_items_sql_changelog, net_changelog

    view_name = "behavior_log_view"
    behavior(spark, data_dir).createOrReplaceTempView(view_name)
    changelog = hot_items_sql_changelog(spark, view_name)
    return net_changelog(deliver(spark, changelog, "hot_items_sql_changelog"))


def hot_items_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retractions and additions late views make to the hot item ranking.

    A view is on time for a window unless a view earlier in the log carries a
    time at or after the window's end. The ranking over on-time views is the
    one first published; the ranking over all views is the revised one.
    """
    b = behavior(spark, data_dir)
    v = traffic.views(b).select("seq", "item_id", "ts")
    tasks = tasks_for(v)
    v = prior_max(distinct_records(v, "seq", tasks), "seq", "ts", "prior_ts")
    on_time = windowed_count(
        v, ["item_id"], "ts", "1 hour", "5 minutes", not_before="prior_ts", tasks=tasks
    )
    everything = windowed_count(v, ["item_id"], "ts", "1 hour", "5 minutes", tasks=tasks)
    previous = top_n(on_time, ["window_end"], "item_id", 5, few_groups=True)
    current = top_n(everything, ["window_end"], "item_id", 5, few_groups=True)
    return ranking_changelog(previous, current)


def cart_then_buy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts followed by a purchase of the same item by the same user within 15 minutes."""
    b = behavior(spark, data_dir).where(F.col("user_id").isNotNull())
    m = match_followed_by(
        b,
        ["user_id", "item_id"],
        F.col("behavior") == F.lit("cart"),
        F.col("behavior") == F.lit("buy"),
        "15 minutes",
    )
    return m.select(
        F.col("first_seq").alias("cart_seq"),
        "user_id",
        "item_id",
        F.col("first_ts").alias("cart_ts"),
        F.col("then_ts").alias("buy_ts"),
        "status",
    )


# --- web access log -------------------------------------------------------

ACCESS_FIELDS_SQL = """
WITH f AS (SELECT line_id, string_split(line, ' ') AS p FROM access_log),
g AS (SELECT line_id, p[1] AS ip, p[2] AS user_id, p[4] AS t, p[6] AS method, p[7] AS url
      FROM f WHERE len(p) >= 7 AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')),
parsed AS (SELECT line_id, ip, user_id, try_strptime(t, '%d/%m/%Y:%H:%M:%S') AS ts, method, url FROM g)
"""

INGEST_ACCESS_LOG_SQL = ACCESS_FIELDS_SQL + """
SELECT line_id, ip, user_id, ts, method, url FROM parsed WHERE ts IS NOT NULL
"""

QUARANTINE_ACCESS_SQL = ACCESS_FIELDS_SQL + """
SELECT line_id, line FROM access_log
WHERE line_id NOT IN (SELECT line_id FROM parsed WHERE ts IS NOT NULL)
"""

URL_HIT_COUNTS_SQL = ACCESS_FIELDS_SQL + """
, r AS (SELECT url, epoch(ts)::BIGINT AS s FROM parsed WHERE ts IS NOT NULL AND method = 'GET')
SELECT url, make_timestamp((s - s % 5 + 5 * k) * 1000000) AS window_end, count(*) AS cnt
FROM r, range(1, 121) t(k) GROUP BY ALL
"""

URL_UNIQUE_VISITORS_HOURLY_SQL = ACCESS_FIELDS_SQL + """
, r AS (SELECT url, ip, epoch(ts)::BIGINT AS s FROM parsed WHERE ts IS NOT NULL AND method = 'GET')
SELECT url, make_timestamp((s - s % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS requests, count(DISTINCT ip) AS visitors
FROM r GROUP BY ALL
"""

HOT_URLS_SQL = ACCESS_FIELDS_SQL + """
, r AS (SELECT line_id, url, epoch(ts)::BIGINT AS s FROM parsed WHERE ts IS NOT NULL AND method = 'GET'),
p AS (SELECT *, max(s) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior FROM r),
w AS (SELECT url, s - s % 5 + 5 * k AS end_s, prior FROM p, range(1, 121) t(k)),
c AS (SELECT url, end_s, count(*) AS cnt FROM w WHERE prior IS NULL OR prior < end_s + 62
      GROUP BY ALL),
k AS (SELECT end_s, url, cnt, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url) AS rank
      FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, cnt
FROM k WHERE rank <= 5
"""


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "access_log")


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed web access log lines; malformed lines are skipped."""
    return parse_access_log(access_lines(spark, data_dir))


def quarantine_malformed_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access log line that cannot be typed, unchanged, as a quarantine table."""
    bad = quarantine_access_log(access_lines(spark, data_dir))
    return deliver(spark, bad, "access_quarantine")


def url_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests per URL over the last 10 minutes, every 5 seconds."""
    r = requests(parse_access_log(access_lines(spark, data_dir)))
    return windowed_count(r.select("url", "ts"), ["url"], "ts", "10 minutes", "5 seconds")


def url_unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct client addresses per URL and hour."""
    from tidemark.operators.windows import tumbling_window_end

    r = requests(parse_access_log(access_lines(spark, data_dir)))
    return r.groupBy("url", tumbling_window_end("ts", "1 hour").alias("window_end")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("visitors")
    )


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 seconds, the 5 most requested URLs of the last 10 minutes, with late lines.

    Windows accept requests until 2 s of disorder plus 1 minute of lateness
    past their end, judged by the newest time seen earlier in the log. The
    final, revised ranking is written as a table; malformed lines go to
    quarantine.
    """
    lines = access_lines(spark, data_dir)
    deliver(spark, quarantine_access_log(lines), "hot_urls_quarantine")
    r = requests(parse_access_log(lines)).select("line_id", "url", "ts")
    r = prior_max(r, "line_id", "ts", "prior_ts")
    r = r.withColumn("_nb", F.col("prior_ts") - F.expr("INTERVAL 62 SECONDS"))
    counts = windowed_count(r, ["url"], "ts", "10 minutes", "5 seconds", not_before="_nb")
    return deliver(spark, top_n(counts, ["window_end"], "url", 5), "hot_urls")


def visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop visits with their views and purchases, split at pauses of more than 30 minutes."""
    return deliver(spark, traffic.visits(behavior(spark, data_dir)), "visits")


VISITS_SQL = """
WITH records AS (
    SELECT DISTINCT seq, user_id, behavior, epoch_s FROM behavior_log WHERE user_id IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) <= 1800 THEN 0 ELSE 1 END AS opens
    FROM records
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit FROM marked
)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS start_ts, make_timestamp(max(epoch_s) * 1000000) AS end_ts,
       count(*) AS events, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
"""


PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, item_id, behavior, epoch_s FROM behavior_log WHERE user_id IS NOT NULL),
v AS (SELECT user_id, item_id, min((epoch_s, seq)) AS at FROM e WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT e.user_id, e.item_id, min((epoch_s, seq)) AS at FROM e JOIN v USING (user_id, item_id)
      WHERE behavior = 'cart' AND (epoch_s, seq) > v.at GROUP BY ALL),
b AS (SELECT DISTINCT e.user_id, e.item_id FROM e JOIN c USING (user_id, item_id)
      WHERE behavior = 'buy' AND (epoch_s, seq) > c.at)
SELECT item_id, count(*) AS viewers, count(c.at) AS carters, count(b.user_id) AS buyers
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY item_id
"""


def purchase_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, how many visitors viewed it, then put it in the cart, then bought it."""
    return deliver(spark, traffic.purchase_funnel(behavior(spark, data_dir)), "purchase_funnel")


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day
           FROM behavior_log WHERE user_id IS NOT NULL AND epoch_s <> 0),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors
FROM d JOIN f USING (user_id) GROUP BY ALL
"""


def visitor_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors who first came on a day, how many were active again on each later day."""
    return deliver(spark, traffic.visitor_retention(behavior(spark, data_dir)), "visitor_retention")


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'buy' AND user_id IS NOT NULL),
c AS (SELECT a.item_id, o.item_id AS other_item_id, count(*) AS visitors
      FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY visitors DESC, other_item_id) AS INTEGER) AS rank,
       other_item_id, visitors
FROM c QUALIFY rank <= 5
"""


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the 5 others that most of its buyers also bought, for product pages."""
    return deliver(spark, traffic.bought_together(behavior(spark, data_dir)), "bought_together")
