"""Streams over files that land one after another; each landing restarts the job.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from tidemark.sources.tables import SCHEMAS
from tidemark.operators.traffic import hot_items
from tidemark.sources.merged import MergedTable
from tidemark.streaming import aggregates, jobs, rankings
from tidemark.streaming.kept import Clock, Panes

START = 1_762_128_000  # a full hour
DAY = 86_400


def seconds(ts: dt.datetime) -> int:
    return int(ts.timestamp()) - START


def land(spark, path, table, rows):
    """Adds one file; ``rows`` hold the columns that matter, the rest is null."""
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(path)


LATE = {
    "page_views": (aggregates.page_views_stream, "behavior_log", {"behavior": "pv", "item_id": 1}, "pv", 3600),
    "hot_items": (aggregates.hot_items_stream, "behavior_log", {"behavior": "pv", "item_id": 1}, "cnt", 3600),
    "ad_clicks": (aggregates.ad_clicks_by_province_stream, "ad_clicks", {"province": "p", "ad_id": 1, "user_id": 1}, "cnt", 3600),
    "channels": (aggregates.channel_behavior_counts_stream, "market_events", {"channel": "forum", "behavior": "CLICK", "user_id": 1}, "cnt", 3600),
    "capped_clicks": (jobs.capped_ad_clicks_stream, "ad_clicks", {"province": "p", "ad_id": 1, "user_id": 1}, "cnt", 3600),
}


@pytest.mark.parametrize("name", LATE)
def test_late_records_count_in_open_windows(spark, tmp_path, name):
    job, table, fields, count, end = LATE[name]
    unit = {"epoch_s": 1, "epoch_ms": 1000}["epoch_ms" if table == "market_events" else "epoch_s"]
    time = "epoch_ms" if table == "market_events" else "epoch_s"
    row = lambda seq, at: {"seq": seq, time: (START + at) * unit, **fields}
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, source, table, [row(1, 100), row(2, 3000)])
    job(spark, source, out)
    land(spark, source, table, [row(3, 2400), row(4, 3001), row(2, 3000)])
    job(spark, source, out)
    land(spark, source, table, [row(5, 3 * 3600)])
    job(spark, source, out)
    land(spark, source, table, [row(6, 3 * 3600 + 60)])
    got = {seconds(r["window_end"]): r[count] for r in job(spark, source, out).collect()}
    assert got[end] == 4


PAIRS = [
    (jobs.login_fail_pairs_stream, 2), (jobs.login_fail_strict_pairs_stream, 2), (jobs.login_fail_consecutive_stream, 2),
]


@pytest.mark.parametrize("job,first", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_login_streams_go_on_after_a_lone_last_event(spark, tmp_path, job, first):
    row = lambda seq, user, at: {"seq": seq, "user_id": user, "event_type": "fail", "epoch_s": START + at}
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, source, "login_events", [row(1, 7, 0), row(2, 8, 10), row(3, 8, 11), row(4, 9, 17)])
    job(spark, source, out)
    land(spark, source, "login_events", [row(5, 9, 100)])
    job(spark, source, out)
    land(spark, source, "login_events", [row(6, 9, 200)])
    assert [r["first_seq"] for r in job(spark, source, out).collect()] == [first]


def test_both_sides_are_reported_when_one_came_too_late(spark, tmp_path):
    pay = lambda seq, tx, at: {"seq": seq, "order_id": seq, "event_type": "pay", "tx_id": tx, "epoch_s": START + at}
    receipt = lambda seq, tx, at: {"seq": seq, "tx_id": tx, "pay_channel": "card", "epoch_s": START + at}
    orders, receipts, out = (str(tmp_path / d) for d in ("orders", "receipts", "out"))
    steps = [
        ([pay(1, "other", 0)], [receipt(1, "early", 0), receipt(2, "other", 1)]),
        ([pay(2, "late", 8)], [receipt(3, "x", 8)]),
        ([pay(3, "early", 10)], [receipt(4, "late", 16)]),
        ([pay(4, "y", 60)], [receipt(5, "z", 60)]),
        ([pay(5, "y2", 900)], [receipt(6, "early", 900)]),
        ([pay(6, "y3", 1800)], [receipt(7, "z3", 1800)]),
    ]
    for p, r in steps:
        land(spark, orders, "order_events", p)
        land(spark, receipts, "receipts", r)
        result = jobs.pay_receipt_reconcile_stream(spark, orders, receipts, out)
    got = sorted((r["tx_id"], r["status"]) for r in result.collect() if r["tx_id"] in ("early", "late", "other"))
    assert got == [
        ("early", "pay_without_receipt"), ("early", "receipt_without_pay"),
        ("late", "pay_without_receipt"), ("late", "receipt_without_pay"), ("other", "matched"),
    ]


def test_the_last_events_count_once_whatever_follows(spark, tmp_path):
    login = lambda seq, at, kind="fail": {"seq": seq, "user_id": 1, "event_type": kind, "epoch_s": START + at}
    source, out = str(tmp_path / "logins"), str(tmp_path / "pairs")
    land(spark, source, "login_events", [login(1, 0), login(2, 2), login(4, 4)])
    pairs = lambda: sorted((r["first_seq"], r["last_seq"]) for r in jobs.login_fail_pairs_stream(spark, source, out).collect())
    assert pairs() == [(1, 2), (2, 4)]
    land(spark, source, "login_events", [login(5, 3, "success"), login(6, 5)])
    assert pairs() == [(1, 2), (4, 6)], "the event between arrived in time"
    land(spark, source, "login_events", [login(7, 90), login(8, 91)])
    assert pairs() == [(1, 2), (4, 6), (7, 8)]

    order = lambda seq, kind, at, tx=None: {"seq": seq, "order_id": 1, "event_type": kind, "epoch_s": START + at, "tx_id": tx}
    source, out = str(tmp_path / "orders"), str(tmp_path / "status")
    land(spark, source, "order_events", [order(1, "create", 0), order(2, "pay", 30), order(3, "pay", 30)])
    for _ in range(2):
        got = jobs.order_payment_status_stream(spark, source, out).collect()
        assert sorted((r["event_seq"], r["status"]) for r in got) == [(2, "paid"), (3, "late_pay")]
        land(spark, source, "order_events", [order(4, "modify", 5000)])


def test_a_receipt_of_the_last_second_matches(spark, tmp_path):
    pay = {"seq": 1, "order_id": 5, "event_type": "pay", "tx_id": "a", "epoch_s": START}
    orders, receipts, out = (str(tmp_path / d) for d in ("orders", "receipts", "out"))
    land(spark, orders, "order_events", [pay])
    land(spark, receipts, "receipts", [{"seq": 1, "tx_id": "a", "pay_channel": "card", "epoch_s": START + 1}])
    for _ in range(2):
        got = jobs.pay_receipt_reconcile_stream(spark, orders, receipts, out).collect()
        assert [(r["tx_id"], r["status"], r["order_id"]) for r in got] == [("a", "matched", 5)]


def test_changes_add_up_to_the_rankings_at_every_point(spark, tmp_path):
    random.seed(5)
    views = [
        {"seq": i, "behavior": random.choice(["pv", "pv", "pv", "buy"]), "item_id": random.randrange(12), "epoch_s": START + 40 * i - random.randrange(90)}
        for i in range(1, 400)
    ]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for start in range(0, len(views), 80):
        land(spark, source, "behavior_log", views[max(0, start - 5) : start + 80])  # some records come twice
        changes = rankings.hot_items_changes_stream(spark, source, out)
    rows = changes.collect()
    table = spark.createDataFrame([(v["seq"], v["behavior"], v["item_id"], v["epoch_s"]) for v in views], "seq long, behavior string, item_id long, epoch_s long")
    now = set()
    for upto in sorted({r["upto_seq"] for r in rows}):
        for is_add in (False, True):
            for r in rows:
                if r["upto_seq"] == upto and r["is_add"] == is_add:
                    (now.add if is_add else now.remove)(tuple(r)[2:])
        seen = table.where(F.col("seq") <= upto).withColumn("ts", F.timestamp_seconds("epoch_s"))
        assert now == {tuple(r) for r in hot_items(seen).select("window_end", "rank", "item_id", "cnt").collect()}
    assert len({r["upto_seq"] for r in rows}) == 5


def test_merged_tables_replace_keys_and_drop_what_they_replaced(spark, tmp_path):
    path = str(tmp_path / "table")
    new = lambda: MergedTable(spark, path, "day int, k int, v string", ["day", "k"], "day")
    rows = lambda *r: spark.createDataFrame(r, "day int, k int, v string")
    table = new()
    assert table.read().count() == 0 and table.last_version() == -1
    table.merge(rows((1, 1, "a"), (1, 1, "b"), (2, 1, "c")))
    for version, value in enumerate("defg", 1):
        table.merge(rows((1, 1, value)), version)
        table.merge(rows((1, 1, value)), version)  # run again after a failure
    assert sorted(map(tuple, new().read().collect())) == [(1, 1, "g"), (2, 1, "c")]
    assert sorted(p.name for p in (tmp_path / "table" / "part=1").iterdir()) == ["version=3", "version=4"]
    new().merge(rows((1, 2, "h")))
    assert sorted(map(tuple, new().read().collect())) == [(1, 1, "g"), (1, 2, "h"), (2, 1, "c")]
    new().merge(rows())
    assert new().last_version() == 5


def test_clicks_that_are_hours_late_still_reach_the_cap(spark, tmp_path):
    click = lambda seq, at: {"seq": seq, "user_id": 1, "ad_id": 1, "province": "p", "epoch_s": START + at}
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in ([click(1, 0), click(2, 9 * 3600)], [click(3, 3600)], [click(4, 7200), click(4, 7200)]):
        land(spark, source, "ad_clicks", rows)
        jobs.capped_ad_clicks_stream(spark, source, out, max_clicks=3)
    assert [(r["user_id"], r["ad_id"]) for r in jobs.blacklist_warnings(spark, out).collect()] == [(1, 1)]


def test_a_final_ranking_stores_each_view_in_one_pane(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, source, "behavior_log", [{"seq": i, "behavior": "pv", "item_id": i, "epoch_s": START + 10 * i} for i in range(9)])
    assert aggregates.hot_items_stream(spark, source, out).columns == ["window_end", "rank", "item_id", "cnt"]
    assert spark.read.parquet(f"{out}/panes").agg(F.count("*"), F.sum("n")).first() == (9, 9)


def test_hot_urls_store_each_request_in_one_pane(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    line = "10.0.0.1 - - 03/11/2025:00:00:{:02} +0000 GET /{}"  # made up for the test
    land(spark, source, "access_log", [{"line_id": i, "line": line.format(i, i % 2)} for i in range(10)])
    got = rankings.hot_urls_stream(spark, source, out).groupBy().agg(F.max("cnt"), F.countDistinct("window_end")).first()
    assert got == (5, 121)
    assert spark.read.parquet(f"{out}/panes").agg(F.count("*"), F.sum("n")).first() == (4, 10)


def test_clicks_of_many_users_are_numbered_together(spark, tmp_path):
    source, out, n = str(tmp_path / "in"), str(tmp_path / "out"), 40_000
    clicks = spark.range(n).selectExpr("id AS seq", "id AS user_id", "1L AS ad_id", "'p' AS province", f"{START} + id % 60 AS epoch_s")
    clicks.coalesce(1).write.parquet(source)
    start = time.monotonic()
    jobs.capped_ad_clicks_stream(spark, source, out)
    assert spark.read.parquet(f"{out}/numbering/result").where("kind = 'click'").count() == n
    assert time.monotonic() - start < 40, "a call for each user takes over a minute"


def test_ranking_changes_store_each_view_in_one_pane(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, source, "behavior_log", [{"seq": i, "behavior": "pv", "item_id": i, "epoch_s": START + 10 * i} for i in range(9)])
    rankings.hot_items_changes_stream(spark, source, out)
    assert spark.read.parquet(f"{out}/panes").agg(F.count("*"), F.sum("n")).first() == (9, 9)


def test_many_transactions_are_reconciled_together(spark, tmp_path):
    orders, receipts, out, n = *(str(tmp_path / d) for d in ("orders", "receipts", "out")), 40_000
    rows = spark.range(n).selectExpr(
        "id AS seq", "id AS order_id", "'pay' AS event_type", "'card' AS pay_channel", "concat('t', id) AS tx_id", f"{START} + id % 60 AS epoch_s")
    rows.coalesce(1).write.parquet(orders)
    rows.coalesce(1).write.parquet(receipts)
    start = time.monotonic()
    got = jobs.pay_receipt_reconcile_stream(spark, orders, receipts, out)
    assert {r["status"]: r["count"] for r in got.groupBy("status").count().collect()} == {"matched": n}
    assert time.monotonic() - start < 40, "a call for each transaction takes over a minute"


def test_a_few_transactions_are_reconciled_in_few_tasks(spark, tmp_path):
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    orders, receipts, out = (str(tmp_path / d) for d in ("orders", "receipts", "out"))
    land(spark, orders, "order_events", [
        {"seq": i, "order_id": i, "event_type": "pay", "tx_id": f"t{i}", "epoch_s": START + i} for i in range(60)
    ])
    land(spark, receipts, "receipts", [{"seq": i, "tx_id": f"t{i}", "epoch_s": START + i} for i in range(60)])
    spark.conf.set(partitions, "50")
    try:
        got = jobs.pay_receipt_reconcile_stream(spark, orders, receipts, out).collect()
    finally:
        spark.conf.set(partitions, before)
    assert sorted(r["order_id"] for r in got) == list(range(60)) and {r["status"] for r in got} == {"matched"}
    assert len(list((tmp_path / "out" / "result").rglob("*.parquet"))) <= 4


def test_a_micro_batch_holds_its_rankings_in_few_tasks(spark, tmp_path):
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    views = spark.range(600).select(F.pmod("id", F.lit(90)).alias("item_id"), F.timestamp_seconds(F.lit(START) + F.col("id")).alias("ts"))
    panes, clock = Panes(views, str(tmp_path / "panes"), ["item_id"], "1 hour", "5 minutes"), Clock(spark, str(tmp_path / "clock"))
    current = rankings.current_rankings(spark, str(tmp_path / "rankings"), "item_id", "long")
    spark.conf.set(partitions, "50")
    try:
        _, after = rankings.rerank(current, panes, clock, views, 0, 5, 0)
        assert after.rdd.getNumPartitions() <= rankings.RANKING_TASKS
        assert after.count() == 13 * 5
        after.unpersist()
    finally:
        spark.conf.set(partitions, before)
