"""How late the records of each log arrive, to choose what delay a stream should wait."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequence import prior_max
from tidemark.plans.common import events, raw
from tidemark.plans.traffic import ACCESS_FIELDS_SQL
from tidemark.sources.access import parse_access_log
from tidemark.sources.tables import distinct_records

LOGS = ("behavior_log", "ad_clicks", "market_events", "login_events", "order_events", "receipts")
#: The delays, in seconds, that the stream jobs wait.
DELAYS = (0, 1, 2, 5, 62)

_TIMES_SQL = "\nUNION ALL ".join(
    f"SELECT DISTINCT '{log}' AS log, seq AS place, {'epoch_ms' if log == 'market_events' else 'epoch_s * 1000'} AS ms FROM {log}"
    for log in LOGS
)
LATE_RECORDS_SQL = ACCESS_FIELDS_SQL + f"""
, t AS ({_TIMES_SQL}
UNION ALL SELECT 'access_log', line_id, epoch_ms(ts) FROM parsed WHERE ts IS NOT NULL),
lags AS (SELECT log, coalesce(max(ms) OVER (PARTITION BY log ORDER BY place
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms, 0) AS lag FROM t)
SELECT log, CAST(delay AS INTEGER) AS delay_s, count(*) AS records, count(*) FILTER (WHERE lag > delay * 1000) AS late_records
FROM lags, unnest({list(DELAYS)}) d(delay) GROUP BY ALL
"""


def late_by_delay(log: DataFrame, delays: Sequence[int] = DELAYS, place: str = "seq") -> DataFrame:
    """``delay_s, records, late_records`` of one log of ``(place, ts)``, copies left out.

    A record is late if one at an earlier place has a time that lies more than
    the delay after its own.
    """
    records = prior_max(distinct_records(log.select(place, "ts"), place), place, "ts", "newest")
    lag = F.unix_micros("newest") - F.unix_micros("ts")
    counted = records.agg(
        F.count("*").alias("records"),
        F.array(*(F.struct(F.lit(d).alias("delay_s"), F.count_if(lag > d * 1_000_000).alias("late_records")) for d in delays)).alias("late"),
    )
    return counted.select("records", F.inline("late")).select("delay_s", "records", "late_records")


def late_records_by_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and delay, how many records arrive later than that."""
    access = parse_access_log(raw(spark, data_dir, "access_log"))
    found = late_by_delay(access, place="line_id").select(F.lit("access_log").alias("log"), "*")
    for log in LOGS:
        found = found.unionByName(late_by_delay(events(spark, data_dir, log)).select(F.lit(log).alias("log"), "*"))
    return found
