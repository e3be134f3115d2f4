"""Per-key detection on streams, in event-time order.

A later micro-batch may hold earlier events. ``detect`` therefore holds events
back until the watermark has passed them and then hands each key's events to a
detector in ``(ts, seq)`` order: events behind the watermark are dropped, so
everything still to come is later than what is released. A detector consumes
the released events one by one and may also act when the watermark passes one of
its deadlines (a burst's end, an order's payment limit).

Detectors keep only small memos (the previous event, an open burst, pending
orders). Memos and held events form one table that each micro-batch writes for
the next. All keys of a partition are scanned in one Python call, since most have
only a few events.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros, micros
from tidemark.operators.grouped import map_sorted_groups
from tidemark.sources.merged import read_if_written
from tidemark.sources.tables import tasks_for
from tidemark.streaming.kept import Clock, Kept, first_deliveries
from tidemark.streaming.runner import Output, run_batches

# The detectors run in executor Python workers; ship this module's code with
# the task so it runs where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The time of a key's memo, which comes before all of its events.
MEMO = -(1 << 62)

#: Events and memos that one task scans, in about a second.
EVENTS_PER_TASK = 20_000


class Detector:
    """Sequential logic over one key's events in ``(ts, seq)`` order.

    Events are lists ``[ts_us, seq, *fields]``; outputs are tuples in the
    order of ``columns``.
    """

    columns: list[str] = []

    def initial(self) -> dict:
        return {}

    def step(self, memo: dict, event: list, key: tuple) -> list[tuple]:
        return []

    def on_watermark(self, memo: dict, wm_us: int, key: tuple) -> list[tuple]:
        return []

    def deadline(self, memo: dict) -> int | None:
        return None

    def idle(self, memo: dict, wm_us: int) -> bool:
        return True


def _scan(
    rows: DataFrame, keys: list[str], detector: Detector, schema: str, wm_us: int | None, tasks: int | None = None
) -> DataFrame:
    """Takes each key's memo and events through ``detector``: its findings, and the memos to keep in ``_data``.

    Copies of a record are neighbours and count once. Without ``wm_us`` nothing
    that waits for time to pass is decided.
    """
    columns = detector.columns
    places = [columns.index(k) for k in keys]

    def decide(group: dict) -> list[tuple]:
        key = tuple(group[k][0] for k in keys)
        memo, last, out = None, None, []
        for t, seq, data in zip(group["_t"].tolist(), group["_seq"].tolist(), group["_data"]):
            if t == MEMO:
                memo = json.loads(data)
            elif (t, seq, data) != last:
                last = (t, seq, data)
                memo = detector.initial() if memo is None else memo
                out += detector.step(memo, [t, seq, *json.loads(data).values()], key)
        if wm_us is not None:
            out += detector.on_watermark(memo, wm_us, key)
        found = [(*row, None) for row in out]
        if not detector.idle(memo, MEMO if wm_us is None else wm_us):
            kept = [None] * len(columns)
            for place, value in zip(places, key):
                kept[place] = value
            found.append((*kept, json.dumps(memo)))
        return found

    return map_sorted_groups(rows, keys, ["_t", "_seq", "_data"], decide, f"{schema}, _data string", tasks)


def detect(
    events: DataFrame,
    keys: list[str],
    detector: Detector,
    schema: str,
    fields: list[str],
    out: Output,
    delay: str,
    where: str = "true",
    log: str | None = None,
    logs: int = 1,
    route_by: str | None = None,
) -> DataFrame:
    """Runs ``detector`` over each key's events of a stream in event-time order.

    The watermark trails the newest event by ``delay``; with ``log``, a column
    that numbers the ``logs`` the events come from, it trails the log that is
    furthest behind. Events that don't fit ``where`` only move time on. With
    ``route_by``, each value of that column goes to its own folder.

    Returns what was written and what follows from the log's last events, which
    time hasn't passed yet: when more of the log arrives, the stream decides these
    itself, with whatever arrived between them.
    """
    spark, delay_us = events.sparkSession, duration_micros(delay)
    types = ", ".join(f"{k} {events.schema[k].dataType.simpleString()}" for k in keys)
    held = Kept(spark, out.table("held"), f"{types}, _t long, _seq long, _data string")
    clock = Clock(spark, out.table("clock"), logs)
    data = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

    def release(batch: DataFrame, batch_id: int) -> None:
        before, now = (MEMO if t is None else t - delay_us for t in clock.advance(batch, batch_id, log))
        new = batch.where(where).select(*keys, micros("ts").alias("_t"), F.col("seq").alias("_seq"), data.alias("_data"))
        rows = held.before(batch_id).unionByName(new.where(F.col("_t") > F.lit(before)))
        due = rows.where(F.col("_t") <= F.lit(now))
        # Spark doesn't size the tasks of a cached table by their data.
        found = _scan(due, keys, detector, schema, now, tasks_for(due, EVENTS_PER_TASK)).persist()
        (
            found.where("_data IS NULL").drop("_data").withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*([route_by] if route_by else []), "batch_id").parquet(out.result)
        )
        memos = found.where("_data IS NOT NULL").select(*keys, F.lit(MEMO).alias("_t"), F.lit(-1).cast("long").alias("_seq"), "_data")
        held.write(memos.unionByName(rows.where(F.col("_t") > F.lit(now))), batch_id)
        found.unpersist()

    run_batches(events, release, out.checkpoint(), "append")
    written = read_if_written(spark, out.result, f"{schema}, batch_id long").select(*detector.columns)
    left = held.before(clock.batches())
    undecided = _scan(left, keys, detector, schema, None, tasks_for(left, EVENTS_PER_TASK)).where("_data IS NULL")
    return written.unionByName(undecided.select(*detector.columns))


def _ts(us: int | None):
    import pandas as pd

    return None if us is None else pd.Timestamp(us, unit="us", tz="UTC")


class FailPairs(Detector):
    """A failure directly after a failure at most (or, strictly, under) ``interval`` earlier.

    Event fields: ``[fail]``. Output: ``first_seq, first_ts, last_seq, last_ts``.
    """

    def __init__(self, interval_us: int, strict: bool = False, key_name: str = "user_id"):
        self.interval_us, self.strict = interval_us, strict
        self.columns = [key_name, "first_seq", "first_ts", "last_seq", "last_ts"]

    def initial(self):
        return {"last": None}

    def step(self, memo, e, key):
        out = []
        last = memo["last"]
        if last is not None and e[2] and last[2]:
            gap = e[0] - last[0]
            if gap < self.interval_us or (not self.strict and gap == self.interval_us):
                out.append((key[0], last[1], _ts(last[0]), e[1], _ts(e[0])))
        memo["last"] = e
        return out

    def deadline(self, memo):
        return memo["last"] and memo["last"][0] + self.interval_us + 1000

    def idle(self, memo, wm_us):
        return memo["last"] is None or wm_us - memo["last"][0] > self.interval_us


class FailRuns(Detector):
    """Exactly ``times`` adjacent failures spanning under ``within``.

    Event fields: ``[fail]``. Output adds ``match_count``.
    """

    def __init__(self, times: int, within_us: int, key_name: str = "user_id"):
        self.times, self.within_us = times, within_us
        self.columns = [key_name, "first_seq", "first_ts", "last_seq", "last_ts", "match_count"]

    def initial(self):
        return {"recent": []}

    def step(self, memo, e, key):
        recent = (memo["recent"] + [e])[-self.times:]
        memo["recent"] = recent
        if len(recent) == self.times and all(x[2] for x in recent):
            first = recent[0]
            if e[0] - first[0] < self.within_us:
                return [(key[0], first[1], _ts(first[0]), e[1], _ts(e[0]), self.times)]
        return []

    def deadline(self, memo):
        return memo["recent"][-1][0] + self.within_us if memo["recent"] else None

    def idle(self, memo, wm_us):
        r = memo["recent"]
        return not r or wm_us - r[-1][0] >= self.within_us


class FailBursts(Detector):
    """Bursts: a failure opens one, failures within ``interval`` join, anything else cancels.

    Event fields: ``[fail]``. Output: ``first_ts, last_ts, fail_count``.
    """

    def __init__(self, interval_us: int, key_name: str = "user_id"):
        self.interval_us = interval_us
        self.columns = [key_name, "first_ts", "last_ts", "fail_count"]

    def initial(self):
        return {"open": None}  # [first_us, count, last_us]

    def _close(self, memo, key):
        b = memo["open"]
        memo["open"] = None
        if b is not None and b[1] >= 2:
            return [(key[0], _ts(b[0]), _ts(b[2]), b[1])]
        return []

    def step(self, memo, e, key):
        out = []
        b = memo["open"]
        if b is not None and e[0] > b[0] + self.interval_us:
            out += self._close(memo, key)
            b = None
        if b is None:
            if e[2]:
                memo["open"] = [e[0], 1, e[0]]
        elif e[2]:
            b[1] += 1
            b[2] = e[0]
        else:
            memo["open"] = None
        return out

    def on_watermark(self, memo, wm_us, key):
        b = memo["open"]
        if b is not None and wm_us >= b[0] + self.interval_us:
            return self._close(memo, key)
        return []

    def deadline(self, memo):
        b = memo["open"]
        return None if b is None else b[0] + self.interval_us

    def idle(self, memo, wm_us):
        return memo["open"] is None


class FollowedBy(Detector):
    """Each ``first`` event paired with the next ``then`` event; timeout at ``within``.

    Event fields: ``[is_first, is_then]``. Output: ``first_seq, first_ts,
    then_ts, status``.
    """

    def __init__(self, within_us: int, key_names: list[str]):
        self.within_us = within_us
        self.key_names = key_names
        self.columns = [*key_names, "first_seq", "first_ts", "then_ts", "status"]

    def initial(self):
        return {"pending": []}  # [[seq, ts_us], ...]

    def step(self, memo, e, key):
        out = []
        if e[3]:
            for seq, t in memo["pending"]:
                if e[0] - t < self.within_us:
                    out.append((*key, seq, _ts(t), _ts(e[0]), "matched"))
                else:
                    out.append((*key, seq, _ts(t), None, "timeout"))
            memo["pending"] = []
        elif e[2]:
            memo["pending"].append([e[1], e[0]])
        return out

    def on_watermark(self, memo, wm_us, key):
        out, keep = [], []
        for seq, t in memo["pending"]:
            if wm_us >= t + self.within_us:
                out.append((*key, seq, _ts(t), None, "timeout"))
            else:
                keep.append([seq, t])
        memo["pending"] = keep
        return out

    def deadline(self, memo):
        p = memo["pending"]
        return min(t for _, t in p) + self.within_us if p else None

    def idle(self, memo, wm_us):
        return not memo["pending"]


class PaymentStatus(Detector):
    """``paid``, ``no_pay`` and ``late_pay`` outcomes of one order.

    Event fields: ``[is_create]``. Output: ``event_seq, order_id, create_ts,
    pay_ts, status``.
    """

    columns = ["event_seq", "order_id", "create_ts", "pay_ts", "status"]

    def __init__(self, timeout_us: int):
        self.timeout_us = timeout_us

    def initial(self):
        return {"open": None}  # [seq, ts_us]

    def step(self, memo, e, key):
        out = []
        o = memo["open"]
        if o is not None and e[0] - o[1] > self.timeout_us:
            out.append((o[0], key[0], _ts(o[1]), None, "no_pay"))
            o = memo["open"] = None
        if e[2]:
            memo["open"] = [e[1], e[0]]
        elif o is not None:
            out.append((e[1], key[0], _ts(o[1]), _ts(e[0]), "paid"))
            memo["open"] = None
        else:
            out.append((e[1], key[0], None, _ts(e[0]), "late_pay"))
        return out

    def on_watermark(self, memo, wm_us, key):
        o = memo["open"]
        if o is not None and wm_us >= o[1] + self.timeout_us:
            memo["open"] = None
            return [(o[0], key[0], _ts(o[1]), None, "no_pay")]
        return []

    def deadline(self, memo):
        o = memo["open"]
        return None if o is None else o[1] + self.timeout_us

    def idle(self, memo, wm_us):
        return memo["open"] is None


class Reconcile(Detector):
    """One-to-one payment and receipt reconciliation of one transaction.

    Each side keeps its first record in event-time order. Both known: one
    ``matched`` row when the receipt lies from ``before`` ahead to ``after``
    behind the payment, else one unmatched row per side. A payment alone is
    unmatched once event time passes it by ``after``, a receipt alone once it
    passes by ``before``. Decided transactions are remembered for ``horizon``
    so that repeated receipts or payments are ignored.

    Event fields: ``[is_pay, order_id, pay_channel]``.
    """

    columns = ["tx_id", "status", "order_id", "pay_ts", "pay_channel", "receipt_ts"]

    def __init__(self, before_us: int, after_us: int, horizon_us: int):
        self.before_us, self.after_us, self.horizon_us = before_us, after_us, horizon_us

    def initial(self):
        return {"pay": None, "rec": None, "pay_done": False, "rec_done": False, "seen": None}

    def _decide(self, memo, key, wm_us):
        out = []
        p, r = memo["pay"], memo["rec"]
        if p and r and not memo["pay_done"] and not memo["rec_done"]:
            if -self.before_us <= r[0] - p[0] <= self.after_us:
                out.append((key[0], "matched", p[1], _ts(p[0]), r[1], _ts(r[0])))
            else:
                out.append((key[0], "pay_without_receipt", p[1], _ts(p[0]), None, None))
                out.append((key[0], "receipt_without_pay", None, None, r[1], _ts(r[0])))
            memo["pay_done"] = memo["rec_done"] = True
        if p and not memo["pay_done"] and (memo["rec_done"] or not r and wm_us >= p[0] + self.after_us):
            out.append((key[0], "pay_without_receipt", p[1], _ts(p[0]), None, None))
            memo["pay_done"] = True
        if r and not memo["rec_done"] and (memo["pay_done"] or not p and wm_us >= r[0] + self.before_us):
            out.append((key[0], "receipt_without_pay", None, None, r[1], _ts(r[0])))
            memo["rec_done"] = True
        return out

    def step(self, memo, e, key):
        memo["seen"] = e[0]
        if e[2]:
            if memo["pay"] is None and not memo["pay_done"]:
                memo["pay"] = [e[0], e[3]]
        elif memo["rec"] is None and not memo["rec_done"]:
            memo["rec"] = [e[0], e[4]]
        return self._decide(memo, key, -(1 << 62))

    def on_watermark(self, memo, wm_us, key):
        return self._decide(memo, key, wm_us)

    def _open(self, memo):
        return (memo["pay"] and not memo["pay_done"]) or (memo["rec"] and not memo["rec_done"])

    def deadline(self, memo):
        if memo["pay"] and not memo["pay_done"]:
            return memo["pay"][0] + self.after_us
        if memo["rec"] and not memo["rec_done"]:
            return memo["rec"][0] + self.before_us
        if memo["seen"] is not None:
            return memo["seen"] + self.horizon_us
        return None

    def idle(self, memo, wm_us):
        if memo["seen"] is None:
            return True
        return not self._open(memo) and wm_us >= memo["seen"] + self.horizon_us


def number_clicks_stream(
    clicks: DataFrame, out: Output, max_clicks: int = 100, held: str = "1 day", offset_s: int = 8 * 3600
) -> None:
    """Numbers each (user, ad, local day)'s clicks on arrival, sorted within a batch.

    Written to the result are the passing clicks (``kind='click'``) and one warning
    per group at its first dropped click (``kind='warning'``). The number that pass
    is exact; which ones follow arrival order across batches. What is kept per group
    is a counter, until event time is ``held`` past the end of the local day.
    """
    spark, held_us, group = clicks.sparkSession, duration_micros(held), ["user_id", "ad_id", "day_no"]
    counters = Kept(spark, out.table("counters"), "user_id long, ad_id long, day_no long, seen long")
    clock = Clock(spark, out.table("clock"))
    first_dropped = max(max_clicks, 2)
    day = F.floor((F.unix_seconds("ts") + F.lit(offset_s)) / F.lit(86400)).cast("long")
    day_end_us = (F.col("day_no") + 1) * F.lit(86_400_000_000) - F.lit(offset_s * 1_000_000)

    def number(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, out.table("seen"), batch_id)
        before, now = clock.advance(fresh, batch_id)
        in_time = F.lit(True) if before is None else micros("ts") > F.lit(before - held_us)
        new = fresh.where(in_time).withColumn("day_no", day)
        seen = counters.before(batch_id)
        # No later click of a batch can pass or be the first one dropped.
        arrival = Window.partitionBy(*group).orderBy("ts", "seq")
        first = new.withColumn("_n", F.row_number().over(arrival)).where(F.col("_n") <= first_dropped)
        number = F.col("_n") + F.coalesce("seen", F.lit(0))
        numbered = first.join(seen, group, "left").withColumn("click_no", number.cast("long"))
        passed = (F.col("click_no") == 1) | (F.col("click_no") < max_clicks)
        kind = F.when(passed, "click").when(F.col("click_no") == first_dropped, "warning")
        (
            numbered.select(*group, "seq", "province", "ts", "click_no", kind.alias("kind"))
            .where("kind IS NOT NULL").withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("kind", "batch_id").parquet(out.result)
        )
        counts = new.groupBy(*group).agg(F.count(F.lit(1)).alias("seen")).unionByName(seen)
        open_days = counts if now is None else counts.where(day_end_us > F.lit(now - held_us))
        counters.write(open_days.groupBy(*group).agg(F.sum("seen").alias("seen")), batch_id)
        fresh.unpersist()

    run_batches(clicks, number, out.checkpoint(), "append")
