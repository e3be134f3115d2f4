"""Ingestion jobs: raw comma-separated log lines in, typed tables and quarantine out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.common import deliver, raw
from tidemark.sources.lines import LAYOUTS, ingest_lines, quarantine_lines

# A field is a whole number when it is an optional sign and decimal digits.
_NUM = "regexp_full_match({f}, '[+-]?[0-9]+')"


def _ingest_sql(log: str) -> str:
    layout = LAYOUTS[log]
    n = len(layout.fields)
    cols, checks = [], [f"len(p) >= {n}"]
    for i, field in enumerate(layout.fields, start=1):
        f = f"p[{i}]"
        if field.kind in ("long", "int", "time"):
            target = "INTEGER" if field.kind == "int" else "BIGINT"
            checks.append(f"{_NUM.format(f=f)} AND try_cast({f} AS {target}) IS NOT NULL")
            value = f"try_cast({f} AS {target})"
            if field.kind == "time":
                value = f"make_timestamp(try_cast({f} AS BIGINT) * 1000000)"
        elif field.kind == "nullable_string":
            value = f"nullif({f}, '')"
        else:
            value = f
        cols.append(f"{value} AS {field.name}")
    return (
        f"WITH s AS (SELECT line_id, string_split(line, ',') AS p FROM csv_lines WHERE log = '{log}')\n"
        f"SELECT line_id, {', '.join(cols)} FROM s WHERE {' AND '.join(checks)}"
    )


INGEST_SQL = {log: _ingest_sql(log) for log in LAYOUTS}

QUARANTINE_LINES_SQL = (
    "WITH ok AS ("
    + " UNION ALL ".join(f"SELECT line_id FROM ({sql})" for sql in INGEST_SQL.values())
    + ")\nSELECT line_id, log, line FROM csv_lines WHERE line_id NOT IN (SELECT line_id FROM ok)"
)


BEHAVIOR_LOG_MERGE_SQL = """
SELECT DISTINCT seq, user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
FROM behavior_log
"""


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "csv_lines")


def ingest_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour log lines; malformed lines are skipped."""
    return ingest_lines(csv_lines(spark, data_dir), "behavior")


def ingest_ad_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ad click lines; malformed lines are skipped."""
    return ingest_lines(csv_lines(spark, data_dir), "ad_click")


def ingest_login_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed login lines; malformed lines are skipped."""
    return ingest_lines(csv_lines(spark, data_dir), "login")


def ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines; an empty transaction id becomes null; malformed lines are skipped."""
    return ingest_lines(csv_lines(spark, data_dir), "order")


def ingest_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed receipt lines; malformed lines are skipped."""
    return ingest_lines(csv_lines(spark, data_dir), "receipt")


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line that fails its log's layout, unchanged, as a quarantine table."""
    return deliver(spark, quarantine_lines(csv_lines(spark, data_dir)), "line_quarantine")
