"""Stream jobs over folders of log files: login alerts, orders, payments, ads, ingestion.

Each job takes ``(spark, source, out)``: ``source`` is the folder where the
log's Parquet files land (two folders for jobs reading two logs), ``out`` the
folder for the job's checkpoints and result table. Running a job again with
the same ``out`` resumes from its checkpoint without losing or repeating
rows. ``files_per_batch`` bounds how many files one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros, event_time
from tidemark.operators.logins import is_failure
from tidemark.sources.tables import BEHAVIOR_LOG, read_table_stream
from tidemark.streaming import stateful
from tidemark.streaming.aggregates import pane_sliding_counts
from tidemark.streaming.dedup import drop_redeliveries
from tidemark.streaming.runner import Output, run, run_batches


def _records(spark, source, table, files_per_batch):
    return read_table_stream(spark, source, table, files_per_batch).withColumn("ts", event_time("epoch_s"))


def _events(spark, source, table, files_per_batch, delay):
    return drop_redeliveries(_records(spark, source, table, files_per_batch), "seq", "ts", delay)


_PAIRS = "user_id long, first_seq long, first_ts timestamp, last_seq long, last_ts timestamp"


def login_fail_pairs_stream(spark: SparkSession, source: str, out: str, files_per_batch=None,
                            interval: str = "2 seconds", delay: str = "5 seconds") -> DataFrame:
    """Alerts on a failed login directly after a failed login at most 2 s earlier."""
    e = _records(spark, source, "login_events", files_per_batch).withColumn("_fail", is_failure())
    det = stateful.FailPairs(duration_micros(interval))
    return stateful.detect(e, ["user_id"], det, _PAIRS, ["_fail"], Output(out), delay)


def login_fail_strict_pairs_stream(spark: SparkSession, source: str, out: str, files_per_batch=None,
                                   within: str = "2 seconds", delay: str = "5 seconds") -> DataFrame:
    """Pattern: a failed login directly followed by another less than 2 s later."""
    e = _records(spark, source, "login_events", files_per_batch).withColumn("_fail", is_failure())
    det = stateful.FailPairs(duration_micros(within), strict=True)
    return stateful.detect(e, ["user_id"], det, _PAIRS, ["_fail"], Output(out), delay)


def login_fail_consecutive_stream(spark: SparkSession, source: str, out: str, files_per_batch=None,
                                  times: int = 2, within: str = "5 seconds",
                                  delay: str = "5 seconds") -> DataFrame:
    """Pattern: ``times`` consecutive failed logins of one account within 5 s."""
    e = _records(spark, source, "login_events", files_per_batch).withColumn("_fail", is_failure())
    det = stateful.FailRuns(times, duration_micros(within))
    return stateful.detect(e, ["user_id"], det, _PAIRS + ", match_count int", ["_fail"], Output(out), delay)


def login_fail_bursts_stream(spark: SparkSession, source: str, out: str, files_per_batch=None,
                             interval: str = "2 seconds", delay: str = "5 seconds") -> DataFrame:
    """Failed-login bursts per account, each reported when event time passes its end."""
    e = _records(spark, source, "login_events", files_per_batch).withColumn("_fail", is_failure())
    det = stateful.FailBursts(duration_micros(interval))
    schema = "user_id long, first_ts timestamp, last_ts timestamp, fail_count long"
    return stateful.detect(e, ["user_id"], det, schema, ["_fail"], Output(out), delay)


def address_fail_bursts_stream(spark: SparkSession, source: str, out: str, files_per_batch=None,
                               interval: str = "2 seconds", delay: str = "5 seconds") -> DataFrame:
    """Failed-login bursts from one address, across accounts, as they end."""
    e = _records(spark, source, "login_events", files_per_batch)
    e = e.withColumn("_fail", is_failure())
    det = stateful.FailBursts(duration_micros(interval), key_name="ip")
    schema = "ip string, first_ts timestamp, last_ts timestamp, fail_count long"
    return stateful.detect(e, ["ip"], det, schema, ["_fail"], Output(out), delay, where="ip IS NOT NULL")


_CREATE_OR_PAY = "event_type IN ('create', 'pay')"
_HAS_PAID = "event_type = 'pay' AND tx_id IS NOT NULL AND tx_id != ''"


def order_timeout_pattern_stream(spark: SparkSession, source: str, out: str, files_per_batch=None,
                                 within: str = "15 minutes", delay: str = "1 second") -> DataFrame:
    """Orders paid within 15 minutes of creation, and timeouts, routed by status."""
    e = _records(spark, source, "order_events", files_per_batch)
    e = e.select(
        "order_id", "seq", "ts", "event_type",
        (F.col("event_type") == "create").alias("_first"),
        (F.col("event_type") == "pay").alias("_then"),
    )
    det = stateful.FollowedBy(duration_micros(within), ["order_id"])
    schema = "order_id long, first_seq long, first_ts timestamp, then_ts timestamp, status string"
    got = stateful.detect(e, ["order_id"], det, schema, ["_first", "_then"], Output(out), delay,
                          where=_CREATE_OR_PAY, route_by="status")
    return got.select(
        "order_id",
        F.col("first_seq").alias("create_seq"),
        F.col("first_ts").alias("create_ts"),
        F.col("then_ts").alias("pay_ts"),
        "status",
    )


def order_payment_status_stream(spark: SparkSession, source: str, out: str, files_per_batch=None,
                                timeout: str = "15 minutes", delay: str = "1 second") -> DataFrame:
    """Order outcomes with timers for unpaid orders, routed by status."""
    e = _records(spark, source, "order_events", files_per_batch)
    e = e.select(
        "order_id", "seq", "ts", "event_type", (F.col("event_type") == "create").alias("_create")
    )
    det = stateful.PaymentStatus(duration_micros(timeout))
    schema = "event_seq long, order_id long, create_ts timestamp, pay_ts timestamp, status string"
    return stateful.detect(e, ["order_id"], det, schema, ["_create"], Output(out), delay,
                           where=_CREATE_OR_PAY, route_by="status")


def _pays(spark, source, files_per_batch, delay):
    return _events(spark, source, "order_events", files_per_batch, delay).where(_HAS_PAID)


def pay_receipt_join_stream(spark: SparkSession, orders_source: str, receipts_source: str, out: str,
                            files_per_batch=None, before: str = "3 seconds", after: str = "5 seconds",
                            delay: str = "1 second") -> DataFrame:
    """Payments joined to receipts from 3 s before to 5 s after, as a stream-stream join.

    Both sides carry a watermark and the join condition bounds time, so Spark
    drops join state once no partner can arrive.
    """
    o = Output(out)
    p = _pays(spark, orders_source, files_per_batch, delay).select(
        F.col("seq").alias("pay_seq"), "tx_id", "order_id", F.col("ts").alias("pay_ts")
    )
    r = _events(spark, receipts_source, "receipts", files_per_batch, delay).select(
        F.col("seq").alias("receipt_seq"), F.col("tx_id").alias("_rtx"), "pay_channel",
        F.col("ts").alias("receipt_ts"),
    )
    cond = (
        (F.col("tx_id") == F.col("_rtx"))
        & (F.col("receipt_ts") >= F.col("pay_ts") - F.expr(f"INTERVAL {duration_micros(before)} MICROSECONDS"))
        & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr(f"INTERVAL {duration_micros(after)} MICROSECONDS"))
    )
    joined = p.join(r, cond, "inner").select(
        "pay_seq", "receipt_seq", "tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts"
    )
    run(joined, o.result, o.checkpoint())
    return spark.read.parquet(o.result)


def pay_receipt_reconcile_stream(spark: SparkSession, orders_source: str, receipts_source: str,
                                 out: str, files_per_batch=None, before: str = "3 seconds",
                                 after: str = "5 seconds", delay: str = "1 second",
                                 horizon: str = "1 day") -> DataFrame:
    """One-to-one reconciliation over both logs; payments wait 5 s, receipts 3 s."""
    p = _records(spark, orders_source, "order_events", files_per_batch).select(
        "tx_id", "seq", "ts", F.lit(True).alias("_is_pay"), "order_id",
        F.lit(None).cast("string").alias("pay_channel"), F.coalesce(F.expr(_HAS_PAID), F.lit(False)).alias("_counts"),
    )
    r = _records(spark, receipts_source, "receipts", files_per_batch).select(
        "tx_id", "seq", "ts", F.lit(False).alias("_is_pay"),
        F.lit(None).cast("long").alias("order_id"), "pay_channel", F.lit(True).alias("_counts"),
    )
    det = stateful.Reconcile(duration_micros(before), duration_micros(after), duration_micros(horizon))
    schema = ("tx_id string, status string, order_id long, pay_ts timestamp, pay_channel string, "
              "receipt_ts timestamp")
    return stateful.detect(p.unionByName(r), ["tx_id"], det, schema, ["_is_pay", "order_id", "pay_channel"],
                           Output(out), delay, where="_counts", log="_is_pay", logs=2, route_by="status")


_NUMBERED = ("user_id long, ad_id long, day_no long, seq long, province string, ts timestamp, click_no long, "
             "kind string, batch_id long")


def capped_ad_clicks_stream(spark: SparkSession, source: str, out: str, files_per_batch=None,
                            max_clicks: int = 100, delay: str = "1 second") -> DataFrame:
    """Capped click counts per province, every 5 s over the last hour, plus warnings.

    Two queries with a table between them: the first numbers clicks per user,
    ad and local day and writes passing clicks and warnings (one folder per
    kind); the second streams the passing clicks into sliding counts. Each
    has its own watermark, so the sliding windows wait for event time alone.
    """
    o = Output(out)
    numbering = Output(o.table("numbering"))
    clicks = _records(spark, source, "ad_clicks", files_per_batch).select("user_id", "ad_id", "seq", "province", "ts")
    stateful.number_clicks_stream(clicks, numbering, max_clicks)
    passed = spark.readStream.schema(_NUMBERED).parquet(numbering.result).where("kind = 'click'")
    return pane_sliding_counts(passed.select("seq", "province", "ts"), ["province"], Output(o.table("counted")), delay=delay)


def blacklist_warnings(spark: SparkSession, out: str) -> DataFrame:
    """The warnings written by ``capped_ad_clicks_stream``: ``user_id, ad_id, day, ts``."""
    w = spark.read.schema(_NUMBERED).parquet(Output(Output(out).table("numbering")).result).where("kind = 'warning'")
    return w.select("user_id", "ad_id", F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"), "ts")


def scan_log_lines(spark: SparkSession, source: str, out: str, files_per_batch=None) -> DataFrame:
    """Raw log lines, unchanged, copied from a stream of files into a table exactly once."""
    o = Output(out)
    lines = read_table_stream(spark, source, "csv_lines", files_per_batch)
    run(lines, o.result, o.checkpoint())
    return spark.read.parquet(o.result).select("line_id", "log", "line")


def behavior_log_merge(spark: SparkSession, source: str, out: str, files_per_batch=None,
                       block_bits: int = 20) -> DataFrame:
    """Merges at-least-once deliveries of the behaviour log into a table keyed by ``seq``.

    Each micro-batch keeps one row per ``seq``, drops the ones the table
    already holds, and writes the rest under its own batch id. The table is
    partitioned by ``seq`` block, and deliveries come in ``seq`` order, so the
    check reads only the few blocks a batch touches. Rewriting a batch
    replaces only its own files, so a replay after a failure changes nothing.
    """
    o = Output(out)
    table = o.table("merged")
    cols = [f.name for f in BEHAVIOR_LOG.fields if f.name != "epoch_s"] + ["ts"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = (
            batch.dropDuplicates(["seq"])
            .withColumn("ts", event_time("epoch_s"))
            .withColumn("seq_block", F.shiftright("seq", block_bits))
            .select(*cols, "seq_block")
        )
        blocks = [r[0] for r in fresh.select("seq_block").distinct().collect()]
        try:
            held = session.read.parquet(table).where(
                F.col("seq_block").isin(blocks) & (F.col("batch_id") < batch_id)
            )
            fresh = fresh.join(held.select("seq"), "seq", "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        (
            fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("seq_block", "batch_id")
            .parquet(table)
        )

    stream = read_table_stream(spark, source, "behavior_log", files_per_batch)
    run_batches(stream, handle, o.checkpoint(), "append")
    return spark.read.parquet(table).select(*cols)
