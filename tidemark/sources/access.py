"""Web server access log lines: typing and quarantine.

A line reads ``ip user - dd/MM/yyyy:HH:mm:ss +zone METHOD url``. It is split
at every single space, keeping empty fields, so doubled spaces shift the
fields and make the line invalid when the time no longer sits in field 3. A
valid line has at least 7 fields and a real calendar time in field 3, read as
UTC (the zone field carries no meaning and is ignored).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss Z"


def _fields(line: str) -> Column:
    return F.split(F.col(line), " ", -1)


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1))


def access_time(raw: Column) -> Column:
    """Field 3 as a UTC timestamp, or null when it is not a real calendar time."""
    parsed = F.try_to_timestamp(F.concat(raw, F.lit(" +0000")), F.lit(TIME_FORMAT))
    return F.when(raw.rlike(TIME_SHAPE), parsed)


def parse_access_log(
    lines: DataFrame, mode: str = "drop", line: str = "line", line_id: str = "line_id"
) -> DataFrame:
    """Typed requests: ``line_id, ip, user_id, ts, method, url``, all text as written."""
    parts = _fields(line)
    ts = access_time(_field(parts, 3))
    valid = F.coalesce((F.size(parts) >= 7) & ts.isNotNull(), F.lit(False))
    checked = lines.select(
        F.col(line_id).alias("line_id"),
        _field(parts, 0).alias("ip"),
        _field(parts, 1).alias("user_id"),
        ts.alias("ts"),
        _field(parts, 5).alias("method"),
        _field(parts, 6).alias("url"),
        valid.alias("_valid"),
    )
    if mode == "failfast":
        bad = checked.where(~F.col("_valid")).limit(1).collect()
        if bad:
            raise ValueError(f"malformed access log line {bad[0]['line_id']}")
    elif mode != "drop":
        raise ValueError("mode must be 'drop' or 'failfast'")
    return checked.where("_valid").drop("_valid")


def quarantine_access_log(
    lines: DataFrame, line: str = "line", line_id: str = "line_id"
) -> DataFrame:
    """Every line ``parse_access_log`` cannot type, unchanged: ``line_id, line``."""
    parts = _fields(line)
    valid = (F.size(parts) >= 7) & access_time(_field(parts, 3)).isNotNull()
    return lines.where(~F.coalesce(valid, F.lit(False))).select(line_id, line)


def requests(parsed: DataFrame, method: str = "GET") -> DataFrame:
    """Typed requests whose method is exactly ``method`` (``'get'`` is not ``'GET'``)."""
    return parsed.where(F.col("method") == F.lit(method))
