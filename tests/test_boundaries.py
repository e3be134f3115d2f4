"""Boundary cases of each rule, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.hashing import bitmap_offset
from tidemark.operators import logins, marketing, orders, traffic
from tidemark.operators.patterns import match_consecutive, match_strict_sequence
from tidemark.operators.windows import windowed_count
from tidemark.sources.access import parse_access_log, quarantine_access_log
from tidemark.sources.lines import ingest_lines, quarantine_lines

BASE = 1_762_128_000  # 2025-11-03 00:00:00 UTC, a whole day


def ts(seconds: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def behaviors(spark, rows):
    """rows: (seq, user_id, item_id, behavior, epoch_s)"""
    df = spark.createDataFrame(
        rows, "seq long, user_id long, item_id long, behavior string, epoch_s long"
    )
    return df.withColumn("category_id", F.lit(1)).withColumn("ts", F.timestamp_seconds("epoch_s"))


def logins_df(spark, rows):
    """rows: (seq, user_id, event_type, epoch_s)"""
    df = spark.createDataFrame(rows, "seq long, user_id long, event_type string, epoch_s long")
    return df.withColumn("ts", F.timestamp_seconds("epoch_s"))


def orders_df(spark, rows):
    """rows: (seq, order_id, event_type, tx_id, epoch_s)"""
    df = spark.createDataFrame(
        rows, "seq long, order_id long, event_type string, tx_id string, epoch_s long"
    )
    return df.withColumn("ts", F.timestamp_seconds("epoch_s"))


def receipts_df(spark, rows):
    """rows: (seq, tx_id, pay_channel, epoch_s)"""
    df = spark.createDataFrame(rows, "seq long, tx_id string, pay_channel string, epoch_s long")
    return df.withColumn("ts", F.timestamp_seconds("epoch_s"))


def test_views_on_an_hour_boundary_fall_in_two_windows(spark):
    df = behaviors(spark, [(1, 1, 1, "pv", BASE + 3599), (2, 1, 1, "pv", BASE + 3600)])
    got = sorted((r.window_end, r.pv) for r in traffic.page_views(df).collect())
    assert got == [(ts(BASE + 3600), 1), (ts(BASE + 7200), 1)]


def test_only_exact_pv_counts_and_copies_count_once(spark):
    rows = [(1, 1, 1, "pv", BASE), (1, 1, 1, "pv", BASE), (2, 1, 1, "PV", BASE),
            (3, 1, 1, "pv ", BASE), (4, None, 1, "pv", BASE), (5, 1, 1, None, BASE)]
    got = traffic.page_views(behaviors(spark, rows)).collect()
    assert [r.pv for r in got] == [2]


def test_ranking_ties_go_to_the_lowest_ids(spark):
    rows = [(i, 1, item, "pv", BASE + 10) for i, item in enumerate([16, 11, 15, 12, 14, 13])]
    got = traffic.hot_items(behaviors(spark, rows)).where(
        F.col("window_end") == F.lit(ts(BASE + 300))
    )
    assert sorted((r["rank"], r.item_id) for r in got.collect()) == [
        (1, 11), (2, 12), (3, 13), (4, 14), (5, 15)
    ]


def test_bitmap_offsets_and_collisions(spark):
    ids = spark.createDataFrame([(7,), (42,), (1000001,), (2000001,)], "u long")
    offsets = [r.o for r in ids.select(bitmap_offset("u").alias("o")).collect()]
    assert offsets == [55, 1714, 588826161, 588826161]
    df = behaviors(spark, [(1, 1000001, 1, "pv", BASE), (2, 2000001, 1, "pv", BASE)])
    assert traffic.unique_visitors(df).first().uv == 2
    assert traffic.unique_visitors_approx(df, method="bitmap").first().uv == 1
    row = traffic.bitmap_undercount(df).first()
    assert (row.uv_exact, row.uv_bitmap, row.lost) == (2, 1, 1)


def test_hour_of_anonymous_views_has_no_visitors(spark):
    df = behaviors(spark, [(1, None, 1, "pv", BASE), (2, None, 2, "pv", BASE + 5)])
    assert traffic.unique_visitors(df).first().uv == 0


def test_running_visitors_repeat_and_new(spark):
    df = behaviors(spark, [(1, 1, 1, "pv", BASE), (2, 1, 1, "pv", BASE + 1), (3, 2, 1, "pv", BASE + 2)])
    got = traffic.running_unique_visitors(df).orderBy("seq").collect()
    assert [r.uv for r in got] == [1, 1, 2]


def clicks_df(spark, rows):
    """rows: (seq, user_id, ad_id, province, epoch_s)"""
    df = spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, epoch_s long")
    return df.withColumn("city", F.lit("c")).withColumn("ts", F.timestamp_seconds("epoch_s"))


def test_the_hundredth_click_of_a_day_is_dropped_with_one_warning(spark):
    rows = [(i, 1, 7, "p", BASE + i) for i in range(1, 102)]
    df = clicks_df(spark, rows)
    assert marketing.cap_daily_clicks(df).count() == 99
    numbered = marketing.number_daily_clicks(df)
    warnings = marketing.blacklist_warnings(numbered).collect()
    assert len(warnings) == 1 and warnings[0].ts == ts(BASE + 100)


def test_local_day_turns_at_sixteen_utc(spark):
    t = BASE + 15 * 3600 + 3599  # 15:59:59 UTC
    df = clicks_df(spark, [(1, 1, 7, "p", t), (2, 1, 7, "p", t + 1)])
    days = sorted(r.day for r in marketing.number_daily_clicks(df).collect())
    assert days[0] != days[1]


def test_cap_of_two_passes_only_the_first(spark):
    df = clicks_df(spark, [(i, 1, 7, "p", BASE + i) for i in range(1, 5)])
    assert marketing.cap_daily_clicks(df, max_clicks=2).count() == 1


@pytest.mark.parametrize("bucket", ["1 minute", "2 seconds"])
def test_bursts(spark, bucket):
    fails = logins_df(spark, [(i + 1, 1, "fail", BASE + i) for i in range(5)])
    got = sorted(
        (r.first_ts, r.last_ts, r.fail_count)
        for r in logins.login_fail_bursts(fails, bucket=bucket).collect()
    )
    assert got == [(ts(BASE), ts(BASE + 2), 3), (ts(BASE + 3), ts(BASE + 4), 2)]
    cancelled = logins_df(spark, [(1, 1, "fail", BASE), (2, 1, "fail", BASE + 1), (3, 1, "success", BASE + 2)])
    assert logins.login_fail_bursts(cancelled, bucket=bucket).count() == 0


def test_pairs_inclusive_and_strict(spark):
    df = logins_df(spark, [(1, 1, "fail", BASE), (2, 1, "fail", BASE + 2)])
    assert logins.login_fail_pairs(df, "2 seconds").count() == 1
    fail = logins.is_failure()
    assert match_strict_sequence(df, "user_id", [fail, fail], "2 seconds").count() == 0
    close = logins_df(spark, [(1, 1, "fail", BASE), (2, 1, "fail", BASE + 1)])
    assert match_strict_sequence(close, "user_id", [fail, fail], "2 seconds").count() == 1


def test_a_success_between_failures_in_one_second_breaks_them(spark):
    df = logins_df(spark, [(1, 1, "fail", BASE), (2, 1, "success", BASE + 1), (3, 1, "fail", BASE + 1)])
    fail = logins.is_failure()
    assert logins.login_fail_pairs(df).count() == 0
    assert match_strict_sequence(df, "user_id", [fail, fail]).count() == 0
    assert match_consecutive(df, "user_id", fail, 2, "5 seconds").count() == 0
    assert logins.login_fail_bursts(df).count() == 0


def test_consecutive_runs_overlap(spark):
    df = logins_df(spark, [(i + 1, 1, "fail", BASE + i) for i in range(4)])
    got = sorted(
        (r.first_ts, r.last_ts)
        for r in match_consecutive(df, "user_id", logins.is_failure(), 3, "5 seconds").collect()
    )
    assert got == [(ts(BASE), ts(BASE + 2)), (ts(BASE + 1), ts(BASE + 3))]


def _status(rows):
    return sorted((r.status, r.create_ts, r.pay_ts) for r in rows)


def test_payment_at_the_deadline(spark):
    df = orders_df(spark, [(1, 9, "create", "", BASE), (2, 9, "pay", "t", BASE + 900)])
    assert [r.status for r in orders.order_timeouts(df).collect()] == ["timeout"]
    assert _status(orders.order_payment_status(df).collect()) == [("paid", ts(BASE), ts(BASE + 900))]
    late = orders_df(spark, [(1, 9, "create", "", BASE), (2, 9, "pay", "t", BASE + 901)])
    assert _status(orders.order_payment_status(late).collect()) == [
        ("late_pay", None, ts(BASE + 901)), ("no_pay", ts(BASE), None)
    ]
    quick = orders_df(spark, [(1, 9, "create", "", BASE), (2, 9, "pay", "t", BASE + 899)])
    assert [r.status for r in orders.order_timeouts(quick).collect()] == ["matched"]


def test_payment_without_order(spark):
    df = orders_df(spark, [(1, 9, "pay", "t", BASE)])
    assert orders.order_timeouts(df).count() == 0
    assert [r.status for r in orders.order_payment_status(df).collect()] == ["late_pay"]


def test_two_creates_share_one_payment_and_a_later_create_replaces(spark):
    df = orders_df(spark, [(1, 9, "create", "", BASE), (2, 9, "create", "", BASE + 10),
                           (3, 9, "pay", "t", BASE + 20)])
    assert sorted(r.status for r in orders.order_timeouts(df).collect()) == ["matched", "matched"]
    assert _status(orders.order_payment_status(df).collect()) == [
        ("paid", ts(BASE + 10), ts(BASE + 20))
    ]


def test_receipt_interval_bounds(spark):
    offsets = {"a": -4, "b": -3, "c": 5, "d": 6}
    pays = orders_df(spark, [(i, i, "pay", tx, BASE + 100) for i, tx in enumerate(offsets, 1)])
    recs = receipts_df(spark, [(i, tx, "card", BASE + 100 + o) for i, (tx, o) in enumerate(offsets.items(), 1)])
    assert sorted(r.tx_id for r in orders.match_receipts(pays, recs).collect()) == ["b", "c"]
    rec = orders.reconcile_payments(pays, recs).collect()
    by_tx = {}
    for r in rec:
        by_tx.setdefault(r.tx_id, []).append(r.status)
    assert by_tx["b"] == ["matched"] and by_tx["c"] == ["matched"]
    assert sorted(by_tx["a"]) == ["pay_without_receipt", "receipt_without_pay"]
    assert sorted(by_tx["d"]) == ["pay_without_receipt", "receipt_without_pay"]


def test_reconciliation_keeps_the_first_receipt(spark):
    pays = orders_df(spark, [(1, 1, "pay", "t", BASE)])
    recs = receipts_df(spark, [(1, "t", "card", BASE + 1), (2, "t", "card", BASE + 2)])
    assert [r.status for r in orders.reconcile_payments(pays, recs).collect()] == ["matched"]
    assert orders.match_receipts(pays, recs).count() == 2


def test_late_rows_count_only_in_windows_open_when_they_arrived(spark):
    # Requests at 0 s; the newest time seen before them makes one window closed.
    rows = spark.createDataFrame(
        [("/a", BASE + 1000, BASE + 1000 + 30 + 62), ("/a", BASE + 1000, BASE + 1000 + 90 + 62)],
        "url string, t long, prior long",
    ).select("url", F.timestamp_seconds("t").alias("ts"),
             (F.timestamp_seconds("prior") - F.expr("INTERVAL 62 SECONDS")).alias("nb"))
    counts = windowed_count(rows, ["url"], "ts", "10 minutes", "5 seconds", not_before="nb")
    at = {r.window_end: r.cnt for r in counts.collect()}
    assert at.get(ts(BASE + 1000 + 35)) == 1  # ended 30 s before: only the first counts
    assert at.get(ts(BASE + 1000 + 95)) == 2  # still open for both


def test_malformed_lines_are_set_aside(spark):
    # Made-up raw lines: valid, short, non-numeric id, padded time, extra field, blank.
    lines = spark.createDataFrame(
        [(1, "behavior", "1,2,3,pv,100"), (2, "behavior", "1,2,3,pv"),
         (3, "behavior", "x,2,3,pv,100"), (4, "behavior", "1,2,3,pv, 100"),
         (5, "behavior", "1,2,3,pv,100,extra"), (6, "behavior", ""),
         (7, "order", "5,create,,100"), (8, "other", "1,2")],
        "line_id long, log string, line string",
    )
    assert sorted(r.line_id for r in ingest_lines(lines, "behavior").collect()) == [1, 5]
    order = ingest_lines(lines, "order").first()
    assert order.tx_id is None and order.event_type == "create"
    assert sorted(r.line_id for r in quarantine_lines(lines).collect()) == [2, 3, 4, 6, 8]
    with pytest.raises(ValueError):
        ingest_lines(lines, "behavior", mode="failfast")


def test_access_lines(spark):
    # Made-up access log lines.
    lines = spark.createDataFrame(
        [(1, "192.0.2.1 - - 03/11/2025:00:00:05 +0000 GET /a"),
         (2, "192.0.2.1 - -  03/11/2025:00:00:05 +0000 GET /a"),
         (3, "192.0.2.1 - - 03/13/2025:00:00:05 +0000 GET /a"),
         (4, "192.0.2.1 - - 03/11/2025:25:00:05 +0000 GET /a"),
         (5, ""), (6, "192.0.2.1 - - 03/11/2025:00:00:05 +0800 get /b extra")],
        "line_id long, line string",
    )
    parsed = {r.line_id: r for r in parse_access_log(lines).collect()}
    assert sorted(parsed) == [1, 6]
    assert parsed[1].ts == ts(BASE + 5) and parsed[6].method == "get"
    assert sorted(r.line_id for r in quarantine_access_log(lines).collect()) == [2, 3, 4, 5]


def test_sketched_visitors_are_close_to_the_exact_count(spark):
    from tests.conftest import data_dir
    from tidemark.plans import traffic as jobs

    exact = {r["window_end"]: r["uv"] for r in jobs.hourly_unique_visitors_job(spark, data_dir("sf0.001")).collect()}
    near = {r["window_end"]: r["uv"] for r in jobs.unique_visitors_hll(spark, data_dir("sf0.001")).collect()}
    assert near.keys() == exact.keys()
    assert all(abs(near[k] - n) <= 0.15 * n + 2 for k, n in exact.items())


@pytest.mark.parametrize("count", [traffic.item_view_counts, traffic.page_views_and_visitors, traffic.hot_items_by_category])
def test_views_are_counted_in_tasks_sized_by_their_number(spark, monkeypatch, count):
    """Shuffles that Spark sizes by compressed bytes would let a task hold any number of views."""
    monkeypatch.setattr(traffic, "tasks_for", lambda *_: 3)
    log = spark.range(50).selectExpr(
        "id AS seq", "id % 7 AS user_id", "id % 5 AS item_id", "1 AS category_id", "'pv' AS behavior", "timestamp_seconds(id * 400) AS ts"
    )
    plan = count(log)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    of_views = [line for line in shuffles if "seq" in line or "_pane" in line or "item_id" in line or "user_id" in line or "category_id" in line]
    assert len(of_views) >= 2 and all("REPARTITION_BY_NUM" in line for line in of_views)


def test_category_rankings_where_spans_of_hours_meet(spark):
    """Views just before and after an even hour share windows."""
    at = [7190, 7200, 7210, 10790, 14399, 14400]
    log = spark.createDataFrame([(i, 1, i % 2, t) for i, t in enumerate(at)], "seq long, category_id int, item_id long, s long")
    got = traffic.hot_items_by_category(log.selectExpr("*", "'pv' AS behavior", "timestamp_seconds(s) AS ts"))
    want = set()
    for end in range(300, 20_000, 300):
        counts = [(-sum(end - 3600 <= t < end for t in at[item::2]), item) for item in (0, 1)]
        want |= {(end, rank, item, -n) for rank, (n, item) in enumerate(sorted(c for c in counts if c[0]), 1)}
    rows = got.selectExpr("unix_seconds(window_end)", "rank", "item_id", "cnt").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
