"""Failed-login alerts.

A failure is ``event_type`` exactly ``'fail'``; every other value, null
included, is a non-failure. Events of a key are ordered by ``(ts, seq)``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros
from tidemark.operators.grouped import map_sorted_groups
from tidemark.operators.sequence import nearest
from tidemark.sources.tables import distinct_records

FAIL = "fail"

# The burst scan runs Python on the executors; shipping this module's code
# with the task lets it run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_failure(event_type: str = "event_type") -> Column:
    return F.coalesce(F.col(event_type) == F.lit(FAIL), F.lit(False))


def login_fail_pairs(
    df: DataFrame,
    interval: str = "2 seconds",
    key: str = "user_id",
    dedup_key: str = "seq",
    strict: bool = False,
) -> DataFrame:
    """Each failure whose directly preceding event of the key is a failure close before it.

    The gap is at most ``interval`` (at most, inclusive; under it when
    ``strict``). Pairs overlap: three failures close together give two rows.
    Output: ``key, first_seq, first_ts, last_seq, last_ts``.
    """
    events = distinct_records(
        df.select(dedup_key, key, "ts", is_failure().alias("_fail")), dedup_key
    )
    with_prev = nearest(events, [key], "ts", dedup_key, fields=["_fail"], name="_prev")
    gap = F.unix_micros("ts") - F.unix_micros(F.col("_prev.ts"))
    limit = F.lit(duration_micros(interval))
    close = (gap < limit) if strict else (gap <= limit)
    hits = with_prev.where(F.col("_fail") & F.col("_prev._fail") & close)
    return hits.select(
        key,
        F.col("_prev.seq").alias("first_seq"),
        F.col("_prev.ts").alias("first_ts"),
        F.col(dedup_key).alias("last_seq"),
        F.col("ts").alias("last_ts"),
    )


# --- bursts ---------------------------------------------------------------
#
# A failure opens a burst at f; failures up to f + interval join it, any other
# event in that span cancels it, and the first event after f + interval (or the
# end of the log) closes it. Where the next burst starts depends on where the
# previous one ended, so the scan is sequential per key. It is split in time
# buckets of at least ``interval``: a burst open when a bucket starts began in
# the previous bucket, and all that matters of it inside the bucket is its
# cutoff f + interval, i.e. how many of the bucket's first events fall at or
# before it. Each bucket is simulated once per such possibility ("class") in
# parallel; a pass over the per-bucket summaries of each key, one row per
# (bucket, class), then picks the class the real history leads to. No task
# ever holds more than one bucket of one key.

_PHASE_A_FIELDS = [
    ("_b", "long"),
    ("kind", "string"),
    ("cls", "int"),
    ("lo", "long"),
    ("absorbed", "long"),
    ("absorbed_last", "long"),
    ("cancelled", "boolean"),
    ("exit_first", "long"),
    ("exit_count", "long"),
    ("exit_last", "long"),
    ("b_first", "long"),
    ("b_last", "long"),
    ("b_count", "long"),
]


def _simulate_bucket(times, fails, interval_us, next_start, cutoff):
    """One pass over a bucket's sorted events with an entry burst cut off at ``cutoff``.

    Returns the entry burst's (absorbed, last absorbed time, cancelled), the
    bursts that open and close inside the bucket, and the burst left open
    across the next bucket boundary, if any.
    """
    absorbed, absorbed_last, cancelled = 0, None, False
    entry_open = cutoff is not None
    cur = None  # [first, cutoff, count, last] of a burst opened in this bucket
    closed = []
    for t, fail in zip(times, fails):
        if entry_open and t > cutoff:
            entry_open = False
        if cur is not None and t > cur[1]:
            if cur[2] >= 2:
                closed.append((cur[0], cur[3], cur[2]))
            cur = None
        if entry_open:
            if fail:
                absorbed += 1
                absorbed_last = t
            else:
                cancelled = True
                entry_open = False
            continue
        if cur is None:
            if fail:
                cur = [t, t + interval_us, 1, t]
        elif fail:
            cur[2] += 1
            cur[3] = t
        else:
            cur = None
    exit_burst = None
    if cur is not None:
        if cur[1] >= next_start:
            exit_burst = (cur[0], cur[2], cur[3])
        elif cur[2] >= 2:
            closed.append((cur[0], cur[3], cur[2]))
    return (absorbed, absorbed_last, cancelled), closed, exit_burst


def _phase_a(interval_us: int, bucket_us: int):
    def run(g: dict) -> list[tuple]:
        times = g["_t"].tolist()
        fails = g["_fail"].tolist()
        b = int(g["_b"][0])
        k = g["_k"][0]
        start, next_start = b * bucket_us, (b + 1) * bucket_us
        # Entry cutoffs lie before start + interval; each distinct time there
        # is a class boundary, and class 0 means nothing is absorbed.
        lows = [None] + sorted({t for t in times if t < start + interval_us})
        rows = []
        for cls, lo in enumerate(lows):
            entry, closed, exit_burst = _simulate_bucket(
                times, fails, interval_us, next_start, lo
            )
            ex = exit_burst or (None, None, None)
            rows.append(
                (k, b, "class", cls, lo, entry[0], entry[1], entry[2], *ex, None, None, None)
            )
            for first, last, count in closed:
                rows.append(
                    (k, b, "burst", cls, None, None, None, None, None, None, None,
                     first, last, count)
                )
        return rows

    return run


def _int(value):
    """An integer read back from a nullable long column (nulls arrive as NaN)."""
    return None if value is None or value != value else int(value)


def _phase_b(interval_us: int):
    import numpy as np

    def run(g: dict) -> list[tuple]:
        k = g["_k"][0]
        buckets = g["_b"]
        lo = g["lo"].tolist()
        cls = g["cls"].tolist()
        cancelled = g["cancelled"].tolist()
        absorbed = g["absorbed"].tolist()
        absorbed_last = g["absorbed_last"].tolist()
        exit_first = g["exit_first"].tolist()
        exit_count = g["exit_count"].tolist()
        exit_last = g["exit_last"].tolist()
        bounds = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True]).tolist()
        out = []
        state = None  # (first, count, last) of the burst open across the boundary

        for a, z in zip(bounds[:-1], bounds[1:]):
            chosen = a
            if state is not None:
                cutoff = state[0] + interval_us
                # Classes are in ascending cutoff order after class 0.
                for i in range(a + 1, z):
                    if _int(lo[i]) <= cutoff:
                        chosen = i
                    else:
                        break
                if not cancelled[chosen]:
                    n = _int(absorbed[chosen])
                    last = _int(absorbed_last[chosen]) if n else state[2]
                    if state[1] + n >= 2:
                        out.append((k, "burst", None, None, state[0], last, state[1] + n))
            out.append((k, "class", int(buckets[a]), _int(cls[chosen]), None, None, None))
            first = _int(exit_first[chosen])
            state = None if first is None else (first, _int(exit_count[chosen]), _int(exit_last[chosen]))
        if state is not None and state[1] >= 2:
            out.append((k, "burst", None, None, state[0], state[2], state[1]))
        return out

    return run


def _relevant_events(
    e: DataFrame, key: str, seq: str, interval_us: int, bucket: str
) -> DataFrame:
    """Drops events that cannot change any reported burst.

    A failure with no other failure of its key within ``interval`` on either
    side opens a burst of one that no other failure can join, and it ends
    before the next failure, so it neither shows nor blocks a burst. A
    non-failure matters only as a canceller, i.e. within ``interval`` after a
    failure. The test runs on the JVM, so the Python scan only sees the dense
    stretches of failures.
    """
    fail = F.col("_fail")
    e = nearest(e, [key], "ts", seq, where=fail, name="_pf", bucket=bucket)
    e = nearest(e, [key], "ts", seq, direction="next", where=fail, name="_nf", bucket=bucket)
    us = F.unix_micros("ts")
    lim = F.lit(interval_us)
    after_fail = F.coalesce(us - F.unix_micros(F.col("_pf.ts")) <= lim, F.lit(False))
    before_fail = F.coalesce(F.unix_micros(F.col("_nf.ts")) - us <= lim, F.lit(False))
    keep = F.when(fail, after_fail | before_fail).otherwise(after_fail)
    return e.where(keep).drop("_pf", "_nf")


def login_fail_bursts(
    df: DataFrame,
    interval: str = "2 seconds",
    min_fails: int = 2,
    key: str = "user_id",
    dedup_key: str = "seq",
    bucket: str = "1 minute",
) -> DataFrame:
    """Bursts of failed logins per key: ``key, first_ts, last_ts, fail_count``.

    A failure that no open burst holds opens one at its time f; failures at
    most f + ``interval`` join it; any other event in that span cancels it; the
    first event after it closes it. Closed bursts of at least ``min_fails``
    failures, two or more, are reported; bursts never overlap.
    """
    if min_fails < 2:
        raise ValueError("a burst has at least 2 failures")
    interval_us = duration_micros(interval)
    bucket_us = duration_micros(bucket)
    if bucket_us < interval_us:
        raise ValueError("bucket must be at least as long as interval")
    key_type = df.schema[key].dataType.simpleString()
    e = distinct_records(
        df.select(dedup_key, key, "ts", is_failure().alias("_fail")), dedup_key
    )
    e = _relevant_events(e, key, dedup_key, interval_us, bucket)
    e = e.select(
        F.col(key).alias("_k"),
        F.col(dedup_key).alias("_seq"),
        F.unix_micros("ts").alias("_t"),
        "_fail",
        F.floor(F.unix_micros("ts") / F.lit(bucket_us)).alias("_b"),
    )
    schema_a = f"_k {key_type}, " + ", ".join(f"{n} {t}" for n, t in _PHASE_A_FIELDS)
    sims = map_sorted_groups(
        e, ["_k", "_b"], ["_t", "_seq"], _phase_a(interval_us, bucket_us), schema_a
    )
    classes = sims.where(F.col("kind") == "class").drop("b_first", "b_last", "b_count")
    schema_b = f"_k {key_type}, kind string, _b long, cls int, b_first long, b_last long, b_count long"
    picked = map_sorted_groups(classes, ["_k"], ["_b", "cls"], _phase_b(interval_us), schema_b)
    chosen = picked.where(F.col("kind") == "class").select("_k", "_b", "cls")
    inside = sims.where(F.col("kind") == "burst").join(chosen, ["_k", "_b", "cls"])
    across = picked.where(F.col("kind") == "burst")
    cols = ["_k", "b_first", "b_last", "b_count"]
    bursts = inside.select(*cols).unionByName(across.select(*cols))
    return bursts.where(F.col("b_count") >= min_fails).select(
        F.col("_k").alias(key),
        F.timestamp_micros("b_first").alias("first_ts"),
        F.timestamp_micros("b_last").alias("last_ts"),
        F.col("b_count").alias("fail_count"),
    )
