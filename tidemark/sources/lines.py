"""Raw comma-separated log lines: reading, typing and quarantine.

Each log has a fixed field layout with no header and no quoting. A line is
valid when it has at least as many fields as its layout (extra fields are
ignored) and every numeric field is an optional sign followed by decimal
digits that fit the column type, times a timestamp. Valid lines become typed rows; the others
go, unchanged, to a quarantine table, so the two together cover the input
exactly once. ``mode='failfast'`` raises on the first malformed line instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import event_time

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
#: Epoch seconds beyond this don't fit a timestamp.
LAST_SECOND = 9_223_372_036_853


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "long", "int", "string", "nullable_string", or "time"


@dataclass(frozen=True)
class Layout:
    log: str
    fields: tuple[Field, ...]


# Field layouts of the five comma-separated logs, in field order.
LAYOUTS = {
    "behavior": Layout(
        "behavior",
        (
            Field("user_id", "long"),
            Field("item_id", "long"),
            Field("category_id", "int"),
            Field("behavior", "string"),
            Field("ts", "time"),
        ),
    ),
    "ad_click": Layout(
        "ad_click",
        (
            Field("user_id", "long"),
            Field("ad_id", "long"),
            Field("province", "string"),
            Field("city", "string"),
            Field("ts", "time"),
        ),
    ),
    "login": Layout(
        "login",
        (
            Field("user_id", "long"),
            Field("ip", "string"),
            Field("event_type", "string"),
            Field("ts", "time"),
        ),
    ),
    "order": Layout(
        "order",
        (
            Field("order_id", "long"),
            Field("event_type", "string"),
            Field("tx_id", "nullable_string"),
            Field("ts", "time"),
        ),
    ),
    "receipt": Layout(
        "receipt",
        (
            Field("tx_id", "string"),
            Field("pay_channel", "string"),
            Field("ts", "time"),
        ),
    ),
}


def scan_log(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of a text log (a file or a folder of files) as a ``value`` column."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path)


def _number(raw: Column, kind: str) -> Column:
    """``raw`` as a number when it is a sign and digits fitting ``kind``, else null."""
    return F.when(raw.rlike(WHOLE_NUMBER), raw.try_cast(kind))


def _typed_columns(layout: Layout, parts: Column) -> tuple[list[Column], Column]:
    """The typed values of a split line and the condition that all are valid."""
    values: list[Column] = []
    ok = F.size(parts) >= F.lit(len(layout.fields))
    for i, field in enumerate(layout.fields):
        raw = F.try_element_at(parts, F.lit(i + 1))
        if field.kind in ("long", "int", "time"):
            num = _number(raw, "int" if field.kind == "int" else "long")
            if field.kind == "time":
                num = F.when(num.between(-LAST_SECOND, LAST_SECOND), num)
            ok = ok & num.isNotNull()
            value = event_time(num) if field.kind == "time" else num
        elif field.kind == "nullable_string":
            value = F.when(raw != F.lit(""), raw)
        else:
            value = raw
        values.append(value.alias(field.name))
    return values, F.coalesce(ok, F.lit(False))


def _split(line: str = "line") -> Column:
    return F.split(F.col(line), ",", -1)


def _check_mode(checked: DataFrame, mode: str, what: str) -> None:
    if mode == "drop":
        return
    if mode != "failfast":
        raise ValueError("mode must be 'drop' or 'failfast'")
    bad = checked.where(~F.col("_valid")).limit(1).collect()
    if bad:
        raise ValueError(f"malformed {what} line: {bad[0].asDict()!r}")


def ingest_lines(
    lines: DataFrame,
    log: str,
    mode: str = "drop",
    log_col: str = "log",
    line_col: str = "line",
    id_col: str = "line_id",
) -> DataFrame:
    """Typed rows of the valid lines of one log.

    ``lines`` holds ``line_id, log, line``; rows of other logs are ignored.
    Output: ``line_id`` and the log's typed fields, ``ts`` a timestamp.
    """
    layout = LAYOUTS[log]
    mine = lines.where(F.col(log_col) == F.lit(log))
    values, ok = _typed_columns(layout, _split(line_col))
    checked = mine.select(F.col(id_col).alias("line_id"), *values, ok.alias("_valid"))
    _check_mode(checked, mode, log)
    return checked.where("_valid").drop("_valid")


def quarantine_lines(
    lines: DataFrame, log_col: str = "log", line_col: str = "line", id_col: str = "line_id"
) -> DataFrame:
    """Every line that fails its log's layout, unchanged: ``line_id, log, line``.

    Lines of an unknown log fail too.
    """
    parts = _split(line_col)
    valid = F.lit(False)
    for name, layout in LAYOUTS.items():
        _, ok = _typed_columns(layout, parts)
        valid = F.when(F.col(log_col) == F.lit(name), ok).otherwise(valid)
    return lines.where(~F.coalesce(valid, F.lit(False))).select(id_col, log_col, line_col)
