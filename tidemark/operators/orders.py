"""Order payment outcomes and payment-to-receipt reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros
from tidemark.operators.patterns import match_followed_by
from tidemark.operators.sequence import nearest
from tidemark.sources.tables import distinct_records

CREATE = "create"
PAY = "pay"


def payments(orders: DataFrame) -> DataFrame:
    """Order events that are payments (``event_type`` exactly ``'pay'``) with a transaction id."""
    return orders.where(
        (F.col("event_type") == F.lit(PAY))
        & F.col("tx_id").isNotNull()
        & (F.col("tx_id") != F.lit(""))
    )


def order_timeouts(
    orders: DataFrame, within: str = "15 minutes", dedup_key: str = "seq"
) -> DataFrame:
    """Each order creation paired with the next payment of the order.

    ``matched`` if paid less than ``within`` after creation, else ``timeout``.
    Output: ``order_id, create_seq, create_ts, pay_ts, status``.
    """
    m = match_followed_by(
        orders,
        ["order_id"],
        F.col("event_type") == F.lit(CREATE),
        F.col("event_type") == F.lit(PAY),
        within,
        dedup_key=dedup_key,
    )
    return m.select(
        "order_id",
        F.col("first_seq").alias("create_seq"),
        F.col("first_ts").alias("create_ts"),
        F.col("then_ts").alias("pay_ts"),
        "status",
    )


def order_payment_status(
    orders: DataFrame, timeout: str = "15 minutes", dedup_key: str = "seq"
) -> DataFrame:
    """Per order, ``paid``, ``no_pay`` or ``late_pay`` outcomes.

    Only creates and pays matter. A create opens the order and replaces an open
    one; a pay at most ``timeout`` after the open create is ``paid``; an open
    order whose deadline passes unpaid, or that is still open at the end of the
    log, is ``no_pay``; a pay with no open order is ``late_pay``.

    The state before an event is fixed by the previous create-or-pay alone (a
    create leaves the order open, a pay leaves it closed), so each outcome is
    decided from the event's nearest neighbours. Output: ``event_seq,
    order_id, create_ts, pay_ts, status, tx_id``.
    """
    limit = F.lit(duration_micros(timeout))
    events = distinct_records(
        orders.where(F.col("event_type").isin(CREATE, PAY)).select(
            dedup_key, "order_id", "event_type", "tx_id", "ts"
        ),
        dedup_key,
    ).withColumn("_create", F.col("event_type") == F.lit(CREATE))
    events = nearest(events, ["order_id"], "ts", dedup_key, ["_create"], "previous", name="_prev")
    events = nearest(events, ["order_id"], "ts", dedup_key, ["_create"], "next", name="_next")
    us = F.unix_micros("ts")
    prev_open = F.col("_prev._create") & (us - F.unix_micros(F.col("_prev.ts")) <= limit)
    pays = events.where(~F.col("_create")).select(
        F.col(dedup_key).alias("event_seq"),
        "order_id",
        F.when(prev_open, F.col("_prev.ts")).alias("create_ts"),
        F.col("ts").alias("pay_ts"),
        F.when(prev_open, F.lit("paid")).otherwise(F.lit("late_pay")).alias("status"),
        "tx_id",
    )
    # A create gives a row of its own only when nothing closes or replaces it
    # before its deadline.
    closed_in_time = F.col("_next").isNotNull() & (
        F.unix_micros(F.col("_next.ts")) - us <= limit
    )
    expired = events.where(F.col("_create") & ~closed_in_time).select(
        F.col(dedup_key).alias("event_seq"),
        "order_id",
        F.col("ts").alias("create_ts"),
        F.lit(None).cast("timestamp").alias("pay_ts"),
        F.lit("no_pay").alias("status"),
        F.lit(None).cast("string").alias("tx_id"),
    )
    return pays.unionByName(expired)


def match_receipts(
    pays: DataFrame,
    receipts: DataFrame,
    before: str = "3 seconds",
    after: str = "5 seconds",
    dedup_key: str = "seq",
) -> DataFrame:
    """Every (payment, receipt) pair of one transaction with the receipt from
    ``before`` ahead of the payment to ``after`` behind it, both inclusive.

    ``pays`` are order events (filtered to payments here); the join is an
    equi-join on ``tx_id`` with a range condition, so each transaction's rows
    meet in one task and no pair outside the interval is built. Output:
    ``pay_seq, receipt_seq, tx_id, order_id, pay_ts, pay_channel, receipt_ts``.
    """
    p = distinct_records(
        payments(pays).select(dedup_key, "tx_id", "order_id", "ts"), dedup_key
    ).select(
        F.col(dedup_key).alias("pay_seq"),
        "tx_id",
        "order_id",
        F.col("ts").alias("pay_ts"),
    )
    r = distinct_records(
        receipts.select(dedup_key, "tx_id", "pay_channel", "ts"), dedup_key
    ).select(
        F.col(dedup_key).alias("receipt_seq"),
        F.col("tx_id").alias("_rtx"),
        "pay_channel",
        F.col("ts").alias("receipt_ts"),
    )
    lo = duration_micros(before)
    hi = duration_micros(after)
    gap = F.unix_micros("receipt_ts") - F.unix_micros("pay_ts")
    cond = (F.col("tx_id") == F.col("_rtx")) & gap.between(-lo, hi)
    return p.join(r, cond, "inner").select(
        "pay_seq", "receipt_seq", "tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts"
    )


def _earliest(df: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """One row per ``key``: the first by ``order``, found with a combinable min."""
    agg = df.groupBy(key).agg(F.min(F.struct(*order, *fields)).alias("_m"))
    return agg.select(key, *[F.col(f"_m.{c}").alias(c) for c in order + fields])


def reconcile_payments(
    pays: DataFrame,
    receipts: DataFrame,
    before: str = "3 seconds",
    after: str = "5 seconds",
    dedup_key: str = "seq",
) -> DataFrame:
    """One-to-one reconciliation of payments and receipts per transaction.

    Each side keeps its earliest record per ``tx_id`` by ``(ts, seq)``. A
    kept payment and receipt match when the receipt lies from ``before`` ahead
    to ``after`` behind the payment, inclusive; otherwise each is reported as
    unmatched. Output: ``tx_id, status, order_id, pay_ts, pay_channel,
    receipt_ts`` with status ``matched``, ``pay_without_receipt`` or
    ``receipt_without_pay``.
    """
    p = _earliest(payments(pays), "tx_id", ["ts", dedup_key], ["order_id"]).select(
        "tx_id", "order_id", F.col("ts").alias("pay_ts")
    )
    r = _earliest(receipts, "tx_id", ["ts", dedup_key], ["pay_channel"]).select(
        F.col("tx_id").alias("_rtx"), "pay_channel", F.col("ts").alias("receipt_ts")
    )
    lo = duration_micros(before)
    hi = duration_micros(after)
    gap = F.unix_micros("receipt_ts") - F.unix_micros("pay_ts")
    cond = (F.col("tx_id") == F.col("_rtx")) & gap.between(-lo, hi)
    j = p.join(r, cond, "full_outer")
    status = (
        F.when(F.col("tx_id").isNotNull() & F.col("_rtx").isNotNull(), F.lit("matched"))
        .when(F.col("tx_id").isNotNull(), F.lit("pay_without_receipt"))
        .otherwise(F.lit("receipt_without_pay"))
    )
    return j.select(
        F.coalesce("tx_id", "_rtx").alias("tx_id"),
        status.alias("status"),
        "order_id",
        "pay_ts",
        "pay_channel",
        "receipt_ts",
    )


def order_settlement(
    orders: DataFrame, receipts: DataFrame, timeout: str = "15 minutes", dedup_key: str = "seq"
) -> DataFrame:
    """Each timely paid order with its transaction and whether a receipt reconciled it.

    Output: ``event_seq, order_id, create_ts, pay_ts, tx_id, receipt_ts, settled``.
    """
    paid = order_payment_status(orders, timeout, dedup_key).where(F.col("status") == "paid")
    matched = reconcile_payments(orders, receipts, dedup_key=dedup_key).where(
        F.col("status") == "matched"
    ).select(F.col("tx_id").alias("_mtx"), "receipt_ts")
    j = paid.join(matched, paid["tx_id"] == matched["_mtx"], "left")
    return j.select(
        "event_seq",
        "order_id",
        "create_ts",
        "pay_ts",
        "tx_id",
        "receipt_ts",
        F.col("_mtx").isNotNull().alias("settled"),
    )


def refunds_due(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Confirmed payments of cancelled orders: ``order_id, tx_id, cancel_ts, pay_ts, pay_channel``.

    An order is cancelled unless it was created again after its last cancel. A
    payment may come before or after it, and is confirmed by any receipt of its
    transaction; the first receipt names the channel. Every step keeps one first
    or last record a key, which combines in parts and takes redelivered copies.
    """
    at = F.struct("ts", "seq")
    of = lambda kind: F.when(F.col("event_type") == kind, at)
    ends = events.groupBy("order_id").agg(F.max(of("cancel")).alias("cancelled"), F.max(of("create")).alias("created"))
    ends = ends.where("cancelled IS NOT NULL AND (created IS NULL OR created < cancelled)")
    pays = events.where("event_type = 'pay' AND tx_id <> ''").groupBy("order_id", "tx_id").agg(F.min("ts").alias("pay_ts"))
    first = receipts.groupBy("tx_id").agg(F.min_by("pay_channel", at).alias("pay_channel"))
    return pays.join(ends, "order_id").join(first, "tx_id").select(
        "order_id", "tx_id", F.col("cancelled.ts").alias("cancel_ts"), "pay_ts", "pay_channel"
    )
