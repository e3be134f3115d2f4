"""Event patterns over each key's events in ``(ts, seq)`` order.

Four pattern shapes are offered as DataFrame operators taking ``Column``
predicates: a strict sequence of adjacent steps, a run of adjacent matching
events, a run of any length that ends in another event, and an event followed
(not necessarily directly) by another. All but the runs of any length may
overlap; every starting event is tried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros
from tidemark.operators.sequence import nearest, running_count
from tidemark.sources.tables import distinct_records


def match_consecutive(
    df: DataFrame,
    key: str,
    condition: Column,
    times: int = 2,
    within: str = "5 seconds",
    seq: str = "seq",
    dedup_key: str | None = "seq",
) -> DataFrame:
    """Runs of exactly ``times`` adjacent events of a key that all satisfy
    ``condition`` and span less than ``within``.

    Each event gets its position and the running number of non-matching
    events; a match ends at an event whose ``times - 1`` predecessors match,
    i.e. whose run start, found by an equi-join on ``(key, position)``, has the
    same non-match count. The join key is unique, so a busy key is spread
    over all tasks. Output: ``key, first_seq, first_ts, last_seq, last_ts,
    match_count``.
    """
    if times < 1:
        raise ValueError("times must be at least 1")
    events = df.select(seq, key, "ts", F.coalesce(condition, F.lit(False)).alias("_ok"))
    events = distinct_records(events, dedup_key)
    numbered = running_count(
        events,
        [key],
        "ts",
        seq,
        weights={"_pos": F.lit(1), "_misses": F.when(F.col("_ok"), 0).otherwise(1)},
    )
    last = numbered.where("_ok").alias("l")
    first = numbered.where("_ok").select(
        F.col(key).alias("_k"),
        (F.col("_pos") + F.lit(times - 1)).alias("_end_pos"),
        F.col("_misses").alias("_first_misses"),
        F.col(seq).alias("first_seq"),
        F.col("ts").alias("first_ts"),
    )
    joined = last.join(
        first,
        (F.col(f"l.{key}") == F.col("_k")) & (F.col("l._pos") == F.col("_end_pos")),
    )
    span = F.unix_micros(F.col("l.ts")) - F.unix_micros("first_ts")
    hits = joined.where(
        (F.col("l._misses") == F.col("_first_misses"))
        & (span < F.lit(duration_micros(within)))
    )
    return hits.select(
        F.col(f"l.{key}").alias(key),
        "first_seq",
        "first_ts",
        F.col(f"l.{seq}").alias("last_seq"),
        F.col("l.ts").alias("last_ts"),
        F.lit(times).alias("match_count"),
    )


def match_strict_sequence(
    df: DataFrame,
    key: str,
    steps: Sequence[Column],
    within: str = "2 seconds",
    seq: str = "seq",
    dedup_key: str | None = "seq",
) -> DataFrame:
    """Adjacent events of a key that satisfy ``steps`` one after the other, all
    less than ``within`` apart.

    Matches are built from the end: an event that fits a step takes over the
    match of its next event if that fits the rest. Output: ``key, first_seq,
    first_ts, last_seq, last_ts``.
    """
    fits = [F.coalesce(step, F.lit(False)).alias(f"_fits_{i}") for i, step in enumerate(steps)]
    events = distinct_records(df.select(seq, key, "ts", *fits), dedup_key)
    *earlier, last = (F.col(f"_fits_{i}") for i in range(len(steps)))
    found = events.withColumn("_end", F.when(last, F.struct(F.col("ts").alias("ts"), F.col(seq).alias("seq"))))
    for fit in reversed(earlier):
        found = nearest(found, [key], "ts", seq, ["_end"], "next", name="_next")
        found = found.withColumn("_end", F.when(fit, F.col("_next._end"))).drop("_next")
    span = F.unix_micros("_end.ts") - F.unix_micros("ts")
    return found.where(span < F.lit(duration_micros(within))).select(
        key,
        F.col(seq).alias("first_seq"),
        F.col("ts").alias("first_ts"),
        F.col("_end.seq").alias("last_seq"),
        F.col("_end.ts").alias("last_ts"),
    )


def match_run_then(
    df: DataFrame,
    key: str,
    repeated: Column,
    then: Column,
    gap: str = "2 seconds",
    least: int = 2,
    seq: str = "seq",
    dedup_key: str | None = "seq",
    fields: Sequence[str] = (),
) -> DataFrame:
    """Runs of at least ``least`` ``repeated`` events of a key, of any length,
    directly followed by a ``then`` event.

    Each event of the run lies at most ``gap`` before the event behind it. An
    event is numbered by how often such a chain broke up to it, so a run and
    what ends it share a number and are combined by a partial aggregation: even
    a run that holds much of the log meets in no single task. Output: ``seq,
    key, first_ts, then_ts, run_length`` and ``fields`` of the ``then`` event.
    """
    flags = {"_repeated": repeated, "_then": then}
    events = df.select(seq, key, "ts", *fields, *(F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()))
    events = nearest(distinct_records(events, dedup_key), [key], "ts", seq, ["_repeated"], name="_previous")
    near = F.unix_micros("ts") - F.unix_micros("_previous.ts") <= duration_micros(gap)
    breaks = F.when(F.col("_previous._repeated") & near, 0).otherwise(1)
    chains = running_count(events.withColumn("_breaks", breaks), [key], "ts", seq, "_breaks", name="_chain")
    last = F.max(F.struct("ts", F.col(seq).alias("seq"), "_then", *fields)).alias("_last")
    runs = chains.groupBy(key, "_chain").agg(last, F.min("ts").alias("first_ts"), (F.count("*") - 1).alias("run_length"))
    return runs.where(F.col("_last._then") & (F.col("run_length") >= least)).select(
        F.col("_last.seq").alias(seq), key, "first_ts", F.col("_last.ts").alias("then_ts"), "run_length",
        *(F.col(f"_last.{f}").alias(f) for f in fields),
    )


def match_followed_by(
    df: DataFrame,
    keys: list[str],
    first: Column,
    then: Column,
    within: str = "15 minutes",
    seq: str = "seq",
    dedup_key: str | None = "seq",
    fields: list[str] | None = None,
) -> DataFrame:
    """Pairs every ``first`` event with the next ``then`` event of its key.

    Events matching neither are skipped, and several ``first`` events before
    one ``then`` all pair with it. ``status`` is ``'matched'`` when the gap is
    under ``within`` and ``'timeout'`` otherwise, also when nothing follows;
    ``then_ts`` is null on a timeout. A ``then`` with no earlier ``first``
    gives nothing. Output: ``keys, first_seq, first_ts, then_ts, status``
    plus ``fields`` of the first event.
    """
    fields = fields or []
    events = df.select(
        seq,
        *keys,
        "ts",
        *fields,
        F.coalesce(first, F.lit(False)).alias("_first"),
        F.coalesce(then, F.lit(False)).alias("_then"),
    ).where(F.col("_first") | F.col("_then"))
    events = distinct_records(events, dedup_key)
    with_next = nearest(
        events, keys, "ts", seq, direction="next", where=F.col("_then"), name="_next"
    )
    gap = F.unix_micros(F.col("_next.ts")) - F.unix_micros("ts")
    matched = F.col("_next").isNotNull() & (gap < F.lit(duration_micros(within)))
    return with_next.where("_first").select(
        *keys,
        F.col(seq).alias("first_seq"),
        F.col("ts").alias("first_ts"),
        F.when(matched, F.col("_next.ts")).alias("then_ts"),
        F.when(matched, F.lit("matched")).otherwise(F.lit("timeout")).alias("status"),
        *fields,
    )
