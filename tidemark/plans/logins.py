"""Failed-login alert jobs over the login log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.operators import logins
from tidemark.operators.patterns import match_consecutive, match_run_then, match_strict_sequence
from tidemark.plans.common import deliver, events

_LOGINS_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, ip, event_type, epoch_s FROM login_events),
n AS (SELECT *, coalesce(event_type = 'fail', false) AS fail,
             lag(seq) OVER w AS p_seq, lag(epoch_s) OVER w AS p_s,
             coalesce(lag(event_type) OVER w = 'fail', false) AS p_fail
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
"""

LOGIN_FAIL_PAIRS_SQL = _LOGINS_SQL + """
SELECT user_id, p_seq AS first_seq, make_timestamp(p_s * 1000000) AS first_ts,
       seq AS last_seq, make_timestamp(epoch_s * 1000000) AS last_ts
FROM n WHERE fail AND p_fail AND epoch_s - p_s <= 2
"""

LOGIN_FAIL_STRICT_PAIRS_SQL = _LOGINS_SQL + """
SELECT user_id, p_seq AS first_seq, make_timestamp(p_s * 1000000) AS first_ts,
       seq AS last_seq, make_timestamp(epoch_s * 1000000) AS last_ts
FROM n WHERE fail AND p_fail AND epoch_s - p_s < 2
"""

LOGIN_FAIL_CONSECUTIVE_SQL = _LOGINS_SQL + """
SELECT user_id, p_seq AS first_seq, make_timestamp(p_s * 1000000) AS first_ts,
       seq AS last_seq, make_timestamp(epoch_s * 1000000) AS last_ts, 2 AS match_count
FROM n WHERE fail AND p_fail AND epoch_s - p_s < 5
"""


def _bursts_sql(key: str) -> str:
    """Bursts walked event by event with a recursive query, one step per event of a key."""
    null_filter = f"WHERE {key} IS NOT NULL" if key == "ip" else ""
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT seq, {key} AS k, event_type, epoch_s FROM login_events {null_filter}),
o AS (SELECT k, epoch_s AS t, coalesce(event_type = 'fail', false) AS fail,
             row_number() OVER (PARTITION BY k ORDER BY epoch_s, seq) AS rn FROM e),
walk(k, rn, bf, bc, bl, rf, rl, rc) AS (
  SELECT k, rn, CASE WHEN fail THEN t END, CASE WHEN fail THEN 1 END, CASE WHEN fail THEN t END,
         NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.k, o.rn,
         CASE WHEN w.bf IS NOT NULL AND o.t <= w.bf + 2 THEN CASE WHEN o.fail THEN w.bf END
              WHEN o.fail THEN o.t END,
         CASE WHEN w.bf IS NOT NULL AND o.t <= w.bf + 2 THEN CASE WHEN o.fail THEN w.bc + 1 END
              WHEN o.fail THEN 1 END,
         CASE WHEN w.bf IS NOT NULL AND o.t <= w.bf + 2 THEN CASE WHEN o.fail THEN o.t END
              WHEN o.fail THEN o.t END,
         CASE WHEN w.bf IS NOT NULL AND o.t > w.bf + 2 AND w.bc >= 2 THEN w.bf END,
         CASE WHEN w.bf IS NOT NULL AND o.t > w.bf + 2 AND w.bc >= 2 THEN w.bl END,
         CASE WHEN w.bf IS NOT NULL AND o.t > w.bf + 2 AND w.bc >= 2 THEN w.bc END
  FROM walk w JOIN o ON o.k = w.k AND o.rn = w.rn + 1
),
last_rn AS (SELECT k, max(rn) AS rn FROM o GROUP BY k),
b AS (SELECT k, rf AS f, rl AS l, rc AS c FROM walk WHERE rf IS NOT NULL
      UNION ALL
      SELECT w.k, w.bf, w.bl, w.bc FROM walk w JOIN last_rn USING (k, rn) WHERE w.bc >= 2)
SELECT k AS {key}, make_timestamp(f * 1000000) AS first_ts, make_timestamp(l * 1000000) AS last_ts,
       c AS fail_count FROM b
"""


LOGIN_FAIL_BURSTS_SQL = _bursts_sql("user_id")
IP_LOGIN_FAIL_BURSTS_SQL = _bursts_sql("ip")
LOGIN_FAIL_BURSTS_DAILY_SQL = f"""
WITH bursts AS ({LOGIN_FAIL_BURSTS_SQL})
SELECT user_id, CAST(first_ts AS DATE) AS day, count(*) AS bursts, sum(fail_count)::BIGINT AS failures
FROM bursts GROUP BY ALL
"""

LOGIN_BREAK_INS_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, ip, event_type, epoch_s FROM login_events),
p AS (SELECT *, lag(event_type) OVER w = 'fail' AND epoch_s - lag(epoch_s) OVER w <= 2 AS linked
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
c AS (SELECT *, count(*) FILTER (WHERE linked IS NOT TRUE)
               OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS chain FROM p),
g AS (SELECT user_id, chain, min(epoch_s) AS first_s, count(*) - 1 AS fail_count FROM c GROUP BY ALL)
SELECT seq, user_id, ip, make_timestamp(first_s * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS success_ts, fail_count
FROM c JOIN g USING (user_id, chain) WHERE event_type = 'success' AND fail_count >= 2
"""


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, "login_events")


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed login directly after a failed login of the account at most 2 s earlier."""
    alerts = logins.login_fail_pairs(login_events(spark, data_dir), "2 seconds")
    return deliver(spark, alerts, "login_fail_pairs")


def login_fail_strict_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern: a failed login directly followed by another less than 2 s later."""
    fail = logins.is_failure()
    m = match_strict_sequence(login_events(spark, data_dir), "user_id", [fail, fail], "2 seconds")
    return deliver(spark, m, "login_fail_strict_pairs")


def login_fail_consecutive_job(
    spark: SparkSession, data_dir: str, times: int = 2, within: str = "5 seconds"
) -> DataFrame:
    """Pattern: ``times`` consecutive failed logins of one account within 5 seconds."""
    m = match_consecutive(
        login_events(spark, data_dir), "user_id", logins.is_failure(), times, within
    )
    return deliver(spark, m, "login_fail_consecutive")


def login_fail_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, bursts of two or more failed logins within 2 s, uninterrupted."""
    bursts = logins.login_fail_bursts(login_events(spark, data_dir), "2 seconds")
    return deliver(spark, bursts, "login_fail_bursts")


def ip_login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of failed logins from one address, across accounts, within 2 seconds."""
    e = login_events(spark, data_dir).where(F.col("ip").isNotNull())
    return logins.login_fail_bursts(e, "2 seconds", key="ip")


def login_fail_bursts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC day, the number of failed-login bursts and their failures."""
    bursts = logins.login_fail_bursts(login_events(spark, data_dir), "2 seconds")
    return bursts.groupBy("user_id", utc_day("first_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("bursts"), F.sum("fail_count").alias("failures")
    )


def login_break_ins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins that succeed right after two or more failures in a row, each at
    most 2 s before the next: accounts whose password was guessed."""
    success = F.col("event_type") == "success"
    runs = match_run_then(login_events(spark, data_dir), "user_id", logins.is_failure(), success, "2 seconds", fields=["ip"])
    alerts = runs.select(
        "seq", "user_id", "ip", F.col("first_ts").alias("first_fail_ts"), F.col("then_ts").alias("success_ts"),
        F.col("run_length").alias("fail_count"),
    )
    return deliver(spark, alerts, "login_break_ins")
