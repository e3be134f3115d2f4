"""The hot item ranking stated in Spark SQL over a registered view, as a changelog.

The first ranking of a window is the one over its on-time views, published
when the window closes; late views then revise it, and each revision is a
retraction of the old row plus an addition of the new one. The net content
of the changelog is the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import ranking_changelog
from tidemark.operators.sequence import prior_max
from tidemark.sources.tables import distinct_records, tasks_for

# Spark SQL over a view of the log's distinct page views with an added ``prior_ts``
# column: the newest event time seen earlier in the log. A view is on time
# for a window unless an earlier line of the log already reached the window's
# end. Times are microseconds; a window is named by its last 5 minutes.
#
# A view counts in 12 windows but isn't copied into them: views are counted per
# item and 5 minutes, each count is added where its first window begins to hold it
# and taken away after its last one, and running sums give every window's counts,
# over all views and over on-time views. Items that at least ``n`` others surpass
# are left out before the ranking sorts: the best counts of ``n`` shares of the
# items belong to ``n`` different items.
# ``{cnt}`` picks the count to rank by: ``cnt`` or ``on_time_cnt``. Both
# rankings are the same text up to the counts, so when they run in one
# plan the shuffles are computed once and reused.
RANKING_SQL = """
WITH views AS (
  SELECT item_id, unix_micros(ts) - pmod(unix_micros(ts), 300000000) AS pane,
         unix_micros(prior_ts) - pmod(unix_micros(prior_ts), 300000000) AS prior_pane
  FROM {view}
),
panes AS (
  SELECT item_id, pane, least(greatest(pane, prior_pane), pane + 3600000000) AS on_time_from, count(*) AS n
  FROM views GROUP BY ALL
),
steps AS (
  SELECT item_id, inline(array(
    struct(pane AS at, n AS more, 0L AS more_on_time),
    struct(on_time_from AS at, 0L AS more, n AS more_on_time),
    struct(pane + 3600000000 AS at, -n AS more, -n AS more_on_time)))
  FROM panes
),
sums AS (
  SELECT item_id, at, lead(at) OVER (PARTITION BY item_id ORDER BY at) AS until,
         sum(more) OVER (PARTITION BY item_id ORDER BY at) AS cnt,
         sum(more_on_time) OVER (PARTITION BY item_id ORDER BY at) AS on_time_cnt
  FROM (SELECT /*+ REPARTITION({tasks}, item_id) */ * FROM steps)
),
counts AS (
  SELECT explode(sequence(at, until - 300000000, 300000000)) AS pane, item_id, {cnt} AS cnt
  FROM sums WHERE until > at AND {cnt} > 0
),
best AS (
  SELECT pane, max(cnt) AS cnt FROM counts GROUP BY pane, pmod(xxhash64(item_id), 16 * {n})
),
least AS (
  SELECT pane, coalesce(get(sort_array(collect_list(cnt), false), {n} - 1), 0) AS least_cnt FROM best GROUP BY pane
),
ranked AS (
  SELECT /*+ BROADCAST(least) */ pane, item_id, cnt,
         row_number() OVER (PARTITION BY pane ORDER BY cnt DESC, item_id) AS rank
  FROM counts JOIN least USING (pane) WHERE cnt >= least_cnt
)
SELECT timestamp_micros(pane + 300000000) AS window_end, CAST(rank AS INT) AS rank, item_id, cnt
FROM ranked WHERE rank <= {n}
"""


def _with_prior(spark: SparkSession, view: str) -> tuple[str, int]:
    """Registers the distinct views of ``view`` plus the newest earlier view time
    as ``<view>_timed``; also returns how many tasks share them."""
    views = spark.table(view).where(F.col("behavior") == "pv").select("seq", "item_id", "ts", "behavior")
    tasks = tasks_for(views)
    timed = prior_max(distinct_records(views, tasks=tasks), "seq", "ts", "prior_ts")
    name = f"{view}_timed"
    timed.createOrReplaceTempView(name)
    return name, tasks


def hot_items_sql(spark: SparkSession, view: str, n: int = 5) -> DataFrame:
    """Hot item ranking over all views of a registered behaviour log view."""
    timed, tasks = _with_prior(spark, view)
    return spark.sql(RANKING_SQL.format(view=timed, cnt="cnt", n=n, tasks=tasks))


def hot_items_sql_changelog(spark: SparkSession, view: str, n: int = 5) -> DataFrame:
    """The ranking as a changelog: ``step, is_add, window_end, rank, item_id, cnt``.

    Step 0 adds each window's first ranking; late views then take rows back in
    step 1 and add others in step 2. Applied in this order, a retraction always
    finds its row.
    """
    timed, tasks = _with_prior(spark, view)
    first = spark.sql(RANKING_SQL.format(view=timed, cnt="on_time_cnt", n=n, tasks=tasks))
    final = spark.sql(RANKING_SQL.format(view=timed, cnt="cnt", n=n, tasks=tasks))
    published = first.select(F.lit(0).alias("step"), F.lit(True).alias("is_add"), *first.columns)
    revised = ranking_changelog(first, final)
    return published.unionByName(revised.withColumn("step", F.when(F.col("is_add"), 2).otherwise(1)))


def net_changelog(changelog: DataFrame) -> DataFrame:
    """The rows a changelog leaves standing: additions minus retractions, per row."""
    cols = [c for c in changelog.columns if c not in ("step", "is_add")]
    weight = F.when(F.col("is_add"), 1).otherwise(-1)
    net = changelog.groupBy(*cols).agg(F.sum(weight).alias("_net"))
    return net.where(F.col("_net") > 0).select(*cols)
