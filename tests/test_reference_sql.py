"""Each job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, data_dir, duck
from tidemark.plans import crawl, ingest, lateness, logins, marketing, orders, traffic

CASES = [
    (traffic.hot_items_job, traffic.HOT_ITEMS_SQL),
    (traffic.item_view_counts, traffic.ITEM_VIEW_COUNTS_SQL),
    (traffic.hot_items_by_category, traffic.HOT_ITEMS_BY_CATEGORY_SQL),
    (traffic.hot_categories, traffic.HOT_CATEGORIES_SQL),
    (traffic.hot_items_sql_changelog_job, traffic.HOT_ITEMS_SQL),
    (traffic.hot_items_changelog, traffic.HOT_ITEMS_CHANGELOG_SQL),
    (traffic.hourly_page_views_job, traffic.HOURLY_PAGE_VIEWS_SQL),
    (traffic.hourly_page_views_salted_job, traffic.HOURLY_PAGE_VIEWS_SQL),
    (traffic.hourly_unique_visitors_job, traffic.HOURLY_UNIQUE_VISITORS_SQL),
    (traffic.hourly_pv_uv, traffic.HOURLY_PV_UV_SQL),
    (traffic.uv_bitmap_undercount, traffic.UV_BITMAP_UNDERCOUNT_SQL),
    (traffic.running_unique_visitors_job, traffic.RUNNING_UNIQUE_VISITORS_SQL),
    (traffic.running_unique_visitors_per_event, traffic.RUNNING_UNIQUE_VISITORS_PER_EVENT_SQL),
    (traffic.cart_then_buy_matches, traffic.CART_THEN_BUY_SQL),
    (traffic.ingest_access_log, traffic.INGEST_ACCESS_LOG_SQL),
    (traffic.quarantine_malformed_access_lines, traffic.QUARANTINE_ACCESS_SQL),
    (traffic.url_hit_counts, traffic.URL_HIT_COUNTS_SQL),
    (traffic.url_unique_visitors_hourly, traffic.URL_UNIQUE_VISITORS_HOURLY_SQL),
    (traffic.hot_urls_job, traffic.HOT_URLS_SQL),
    (traffic.visits_job, traffic.VISITS_SQL),
    (traffic.visitor_retention_job, traffic.VISITOR_RETENTION_SQL),
    (traffic.bought_together_job, traffic.BOUGHT_TOGETHER_SQL),
    (crawl.page_redirects, crawl.PAGE_REDIRECTS_SQL),
    (marketing.channel_installs_job, marketing.CHANNEL_INSTALLS_SQL),
    (orders.refunds_due_job, orders.REFUNDS_DUE_SQL),
    (lateness.late_records_by_delay_job, lateness.LATE_RECORDS_SQL),
    (traffic.purchase_funnel_job, traffic.PURCHASE_FUNNEL_SQL),
    (marketing.ad_purchases_job, marketing.AD_PURCHASES_SQL),
    (logins.login_break_ins_job, logins.LOGIN_BREAK_INS_SQL),
    (marketing.ad_clicks_by_province_job, marketing.AD_CLICKS_BY_PROVINCE_SQL),
    (marketing.capped_ad_clicks_job, marketing.CAPPED_AD_CLICKS_SQL),
    (marketing.hot_ads_by_province_capped, marketing.HOT_ADS_BY_PROVINCE_CAPPED_SQL),
    (marketing.dropped_clicks_by_province_daily, marketing.DROPPED_CLICKS_BY_PROVINCE_DAILY_SQL),
    (marketing.channel_behavior_counts, marketing.CHANNEL_BEHAVIOR_COUNTS_SQL),
    (logins.login_fail_bursts_job, logins.LOGIN_FAIL_BURSTS_SQL),
    (logins.ip_login_fail_bursts, logins.IP_LOGIN_FAIL_BURSTS_SQL),
    (logins.login_fail_bursts_daily, logins.LOGIN_FAIL_BURSTS_DAILY_SQL),
    (logins.login_fail_pairs_job, logins.LOGIN_FAIL_PAIRS_SQL),
    (logins.login_fail_strict_pairs_job, logins.LOGIN_FAIL_STRICT_PAIRS_SQL),
    (logins.login_fail_consecutive_job, logins.LOGIN_FAIL_CONSECUTIVE_SQL),
    (orders.order_timeout_pattern_job, orders.ORDER_TIMEOUT_PATTERN_SQL),
    (orders.order_payment_status_job, orders.ORDER_PAYMENT_STATUS_SQL),
    (orders.pay_receipt_join_job, orders.PAY_RECEIPT_JOIN_SQL),
    (orders.pay_receipt_reconcile_job, orders.PAY_RECEIPT_RECONCILE_SQL),
    (orders.order_settlement, orders.ORDER_SETTLEMENT_SQL),
    (orders.order_status_hourly, orders.ORDER_STATUS_HOURLY_SQL),
    (orders.reconciliation_hourly_summary, orders.RECONCILIATION_HOURLY_SUMMARY_SQL),
    (ingest.ingest_behavior_lines, ingest.INGEST_SQL["behavior"]),
    (ingest.ingest_ad_click_lines, ingest.INGEST_SQL["ad_click"]),
    (ingest.ingest_login_lines, ingest.INGEST_SQL["login"]),
    (ingest.ingest_order_lines, ingest.INGEST_SQL["order"]),
    (ingest.ingest_receipt_lines, ingest.INGEST_SQL["receipt"]),
    (ingest.quarantine_malformed_lines, ingest.QUARANTINE_LINES_SQL),
]

# Jobs whose output is large (hundreds of windows per event) run on the
# smallest tables only; the rest also run on the odd copy.
HEAVY = {
    traffic.item_view_counts,
    traffic.hot_items_by_category,
    traffic.url_hit_counts,
    traffic.hot_urls_job,
    marketing.ad_clicks_by_province_job,
    marketing.capped_ad_clicks_job,
    marketing.channel_behavior_counts,
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize(
    "job,sql",
    [c for c in CASES if c[0] not in HEAVY],
    ids=[c[0].__name__ for c in CASES if c[0] not in HEAVY],
)
def test_odd_tables(spark, job, sql):
    folder = data_dir("odd")
    assert_same(job(spark, folder), duck(folder), sql)
