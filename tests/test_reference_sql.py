"""Every job that plain SQL can state, against its reference SQL (DuckDB)."""

from __future__ import annotations

import pytest

from shoplens.plans import events, launches, orders
from shoplens.plans import reference_sql as ref
from tests.compare import duck_rows, spark_rows
from tests.conftest import duck

CASES = [
    ("ingest_launches", launches.ingest_launches, ref.INGEST_LAUNCHES_SQL,
     ["topic", "part_no", "msg_offset", "mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts",
      "event_time", "log_date", "log_hour"]),
    ("launch_rejects", launches.launch_rejects, ref.LAUNCH_REJECTS_SQL,
     ["topic", "part_no", "msg_offset", "payload", "reason"]),
    ("first_launch", launches.first_launch, ref.FIRST_LAUNCH_SQL,
     ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "log_date", "log_hour", "ts"]),
    ("dau_total", launches.dau_total, ref.DAU_TOTAL_SQL, ["log_date", "dau"]),
    ("dau_hourly", launches.dau_hourly, ref.DAU_HOURLY_SQL, ["log_date", "log_hour", "dau"]),
    ("new_devices", launches.new_devices, ref.NEW_DEVICES_SQL, ["log_date", "new_devices"]),
    ("new_accounts", launches.new_accounts, ref.NEW_ACCOUNTS_SQL, ["log_date", "new_accounts"]),
    ("launch_activity", launches.launch_activity, ref.LAUNCH_ACTIVITY_SQL, ["log_date", "launches", "devices"]),
    ("launch_activity_hourly", launches.launch_activity_hourly, ref.LAUNCH_ACTIVITY_HOURLY_SQL,
     ["log_date", "log_hour", "launches", "devices"]),
    ("seen_devices", launches.seen_devices, ref.SEEN_DEVICES_SQL, ["log_date", "mid"]),
    ("unseen_launches", launches.unseen_launches, ref.UNSEEN_LAUNCHES_SQL,
     ["topic", "part_no", "msg_offset", "mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts",
      "event_time", "log_date", "log_hour"]),
    ("dau_cumulative", launches.dau_cumulative, ref.DAU_CUMULATIVE_SQL, ["log_date", "log_hour", "cum_dau"]),
    ("cdc_latest_users", orders.cdc_latest_users, ref.CDC_LATEST_USERS_SQL,
     ["user_id", "login_name", "user_gender", "user_age", "user_level"]),
    ("captured_order_lines", orders.captured_order_lines, ref.CAPTURED_ORDER_LINES_SQL,
     ["order_detail_id", "order_id", "sku_id", "sku_name", "sku_tm_id", "sku_price", "sku_num", "create_time"]),
    ("rolling_unique_devices", launches.rolling_unique_devices, ref.ROLLING_UNIQUE_DEVICES_SQL,
     ["window_start", "window_end", "cnt"]),
    ("window_report", launches.window_report, ref.WINDOW_REPORT_SQL, ["window_start", "line"]),
    ("gmv_total", orders.gmv_total, ref.GMV_TOTAL_SQL, ["create_date", "gmv", "orders"]),
    ("gmv_hourly", orders.gmv_hourly, ref.GMV_HOURLY_SQL, ["create_date", "create_hour", "gmv", "orders"]),
    ("sales_by_region", orders.sales_by_region, ref.SALES_BY_REGION_SQL, ["province_id", "name", "orders", "revenue"]),
    ("cdc_rule_expansion", orders.cdc_rule_expansion, ref.CDC_RULE_EXPANSION_SQL, ["table_name", "event_type", "topic"]),
    ("cdc_row_entries", orders.cdc_row_entries, ref.CDC_ROW_ENTRIES_SQL,
     ["binlog_file", "binlog_pos", "database_name", "table_name", "entry_type", "event_type"]),
    ("cdc_monitored_changes", orders.cdc_monitored_changes, ref.CDC_MONITORED_CHANGES_SQL,
     ["binlog_file", "binlog_pos", "database_name", "table_name", "entry_type", "event_type"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, job, sql, columns):
    import os
    folder = os.path.join(data_root, folder_name)
    got = spark_rows(job(spark, folder), columns)
    want = duck_rows(duck(folder), sql, columns)
    assert len(got) > 0
    assert got == want


WINDOW_CASES = [
    ("coupon_evidence", events.coupon_evidence, ref.COUPON_EVIDENCE_SQL,
     ["mid", "window_start", "window_end", "uids", "item_ids", "events", "browsed"]),
    ("coupon_alerts", events.coupon_alerts, ref.COUPON_ALERTS_SQL,
     ["mid", "window_start", "window_end", "uids", "item_ids", "events", "ts"]),
    ("alerts_per_minute", events.alerts_per_minute, ref.ALERTS_PER_MINUTE_SQL,
     ["doc_id", "mid", "uids", "item_ids", "events", "ts", "alert_date"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,columns", WINDOW_CASES, ids=[c[0] for c in WINDOW_CASES])
def test_coupon_windows_match_brute_force(spark, data_root, folder_name, name, job, sql, columns):
    import os
    folder = os.path.join(data_root, folder_name)
    got = spark_rows(job(spark, folder), columns)
    assert len(got) > 0
    assert got == duck_rows(duck(folder), sql, columns)
