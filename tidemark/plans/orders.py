"""Order payment and receipt reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import orders as ops
from tidemark.operators.windows import tumbling_window_end
from tidemark.plans.common import deliver, events

_ORDER_STATUS_SQL = """
WITH e AS (SELECT DISTINCT seq, order_id, event_type, tx_id, epoch_s FROM order_events
           WHERE event_type IN ('create', 'pay')),
n AS (SELECT *, lag(event_type) OVER w AS p_type, lag(epoch_s) OVER w AS p_s,
             lead(epoch_s) OVER w AS n_s
      FROM e WINDOW w AS (PARTITION BY order_id ORDER BY epoch_s, seq)),
outcomes AS (
  SELECT seq AS event_seq, order_id,
         CASE WHEN p_type = 'create' AND epoch_s - p_s <= 900 THEN make_timestamp(p_s * 1000000) END
           AS create_ts,
         make_timestamp(epoch_s * 1000000) AS pay_ts,
         CASE WHEN p_type = 'create' AND epoch_s - p_s <= 900 THEN 'paid' ELSE 'late_pay' END AS status,
         tx_id
  FROM n WHERE event_type = 'pay'
  UNION ALL
  SELECT seq, order_id, make_timestamp(epoch_s * 1000000), NULL, 'no_pay', NULL
  FROM n WHERE event_type = 'create' AND (n_s IS NULL OR n_s - epoch_s > 900))
"""

ORDER_PAYMENT_STATUS_SQL = _ORDER_STATUS_SQL + """
SELECT event_seq, order_id, create_ts, pay_ts, status FROM outcomes
"""

ORDER_STATUS_HOURLY_SQL = _ORDER_STATUS_SQL + """
, h AS (SELECT epoch(coalesce(create_ts, pay_ts))::BIGINT AS s, status FROM outcomes)
SELECT make_timestamp((s - s % 3600 + 3600) * 1000000) AS window_end, status, count(*) AS n
FROM h GROUP BY ALL
"""

ORDER_TIMEOUT_PATTERN_SQL = """
WITH e AS (SELECT DISTINCT seq, order_id, event_type, epoch_s FROM order_events
           WHERE event_type IN ('create', 'pay')),
n AS (SELECT *, first_value(CASE WHEN event_type = 'pay' THEN epoch_s END IGNORE NULLS)
             OVER (PARTITION BY order_id ORDER BY epoch_s, seq
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS pay_s FROM e)
SELECT order_id, seq AS create_seq, make_timestamp(epoch_s * 1000000) AS create_ts,
       CASE WHEN pay_s - epoch_s < 900 THEN make_timestamp(pay_s * 1000000) END AS pay_ts,
       CASE WHEN pay_s - epoch_s < 900 THEN 'matched' ELSE 'timeout' END AS status
FROM n WHERE event_type = 'create'
"""

PAY_RECEIPT_JOIN_SQL = """
WITH p AS (SELECT DISTINCT seq, order_id, tx_id, epoch_s FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT DISTINCT seq, tx_id, pay_channel, epoch_s FROM receipts)
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.tx_id, p.order_id,
       make_timestamp(p.epoch_s * 1000000) AS pay_ts, r.pay_channel,
       make_timestamp(r.epoch_s * 1000000) AS receipt_ts
FROM p JOIN r ON p.tx_id = r.tx_id AND r.epoch_s BETWEEN p.epoch_s - 3 AND p.epoch_s + 5
"""

_RECONCILE_SQL = """
WITH p AS (SELECT tx_id, arg_min(order_id, (epoch_s, seq)) AS order_id, min(epoch_s) AS s
           FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
           GROUP BY tx_id),
r AS (SELECT tx_id, arg_min(pay_channel, (epoch_s, seq)) AS pay_channel, min(epoch_s) AS s
      FROM receipts GROUP BY tx_id),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id,
             CASE WHEN p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL THEN 'matched'
                  WHEN p.tx_id IS NOT NULL THEN 'pay_without_receipt'
                  ELSE 'receipt_without_pay' END AS status,
             p.order_id, make_timestamp(p.s * 1000000) AS pay_ts, r.pay_channel,
             make_timestamp(r.s * 1000000) AS receipt_ts
      FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id AND r.s BETWEEN p.s - 3 AND p.s + 5)
"""

PAY_RECEIPT_RECONCILE_SQL = _RECONCILE_SQL + "SELECT * FROM j"

RECONCILIATION_HOURLY_SUMMARY_SQL = _RECONCILE_SQL + """
, h AS (SELECT epoch(coalesce(pay_ts, receipt_ts))::BIGINT AS s, status, pay_channel FROM j)
SELECT make_timestamp((s - s % 3600 + 3600) * 1000000) AS window_end, status, pay_channel,
       count(*) AS n
FROM h GROUP BY ALL
"""

ORDER_SETTLEMENT_SQL = _ORDER_STATUS_SQL + ", " + _RECONCILE_SQL.strip()[len("WITH "):] + """
, rec AS (SELECT tx_id, receipt_ts FROM j WHERE status = 'matched')
SELECT o.event_seq, o.order_id, o.create_ts, o.pay_ts, o.tx_id, rec.receipt_ts,
       rec.tx_id IS NOT NULL AS settled
FROM outcomes o LEFT JOIN rec ON o.tx_id = rec.tx_id WHERE o.status = 'paid'
"""


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, "order_events")


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, "receipts")


def order_timeout_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paid within 15 minutes of creation and those timing out, routed by status."""
    m = ops.order_timeouts(order_events(spark, data_dir))
    return deliver(spark, m, "order_timeouts", route_by="status")


def order_payment_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: paid within 15 minutes, expired unpaid, or paid with no open order."""
    s = ops.order_payment_status(order_events(spark, data_dir)).drop("tx_id")
    return deliver(spark, s, "order_payment_status", route_by="status")


def pay_receipt_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments paired with receipts from 3 s before to 5 s after them."""
    pairs = ops.match_receipts(order_events(spark, data_dir), receipts(spark, data_dir))
    return deliver(spark, pairs, "pay_receipt_pairs")


def pay_receipt_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one reconciliation of payments and receipts, routed by status."""
    rec = ops.reconcile_payments(order_events(spark, data_dir), receipts(spark, data_dir))
    return deliver(spark, rec, "pay_receipt_reconciliation", route_by="status")


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timely paid order with its transaction and whether a receipt reconciled it."""
    return ops.order_settlement(order_events(spark, data_dir), receipts(spark, data_dir))


def order_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of paid, unpaid and late-paid order outcomes."""
    s = ops.order_payment_status(order_events(spark, data_dir))
    hour = tumbling_window_end(F.coalesce("create_ts", "pay_ts"), "1 hour")
    return s.groupBy(hour.alias("window_end"), "status").agg(F.count(F.lit(1)).alias("n"))


def reconciliation_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of reconciled and unreconciled payments and receipts per channel."""
    rec = ops.reconcile_payments(order_events(spark, data_dir), receipts(spark, data_dir))
    hour = tumbling_window_end(F.coalesce("pay_ts", "receipt_ts"), "1 hour")
    return rec.groupBy(hour.alias("window_end"), "status", "pay_channel").agg(
        F.count(F.lit(1)).alias("n")
    )


REFUNDS_DUE_SQL = """
WITH o AS (SELECT DISTINCT seq, order_id, event_type, tx_id, epoch_s FROM order_events),
c AS (SELECT order_id, max((epoch_s, seq)) FILTER (WHERE event_type = 'cancel') AS cancelled,
             max((epoch_s, seq)) FILTER (WHERE event_type = 'create') AS created FROM o GROUP BY order_id),
p AS (SELECT order_id, tx_id, min(epoch_s) AS paid_s FROM o WHERE event_type = 'pay' AND tx_id <> '' GROUP BY ALL),
r AS (SELECT tx_id, pay_channel FROM receipts QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1)
SELECT order_id, tx_id, make_timestamp(cancelled[1] * 1000000) AS cancel_ts,
       make_timestamp(paid_s * 1000000) AS pay_ts, pay_channel
FROM p JOIN c USING (order_id) JOIN r USING (tx_id)
WHERE cancelled IS NOT NULL AND (created IS NULL OR created < cancelled)
"""


def refunds_due_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that the provider confirmed for orders that were cancelled, so that the money can be paid back."""
    due = ops.refunds_due(events(spark, data_dir, "order_events"), events(spark, data_dir, "receipts"))
    return deliver(spark, due, "refunds_due")
