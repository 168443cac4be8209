"""Hand-built cases: ties, midnight, replays, dirty payloads, thresholds, search.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity, alerts, cdc, ingest, reports, revenue, sales, windows
from shoplens.sources import topics
from shoplens.sources.tables import CDC_RULES, CHANGE_LOG, EVENT_LOG, LAUNCH_MSGS

T = dt.datetime(2021, 5, 30, tzinfo=dt.timezone.utc)


def ms(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def launch_msg(offset, mid, when, topic="SHOP_STARTUP", part=0, uid=None, arrival=None, raw=None):
    payload = raw if raw is not None else json.dumps({"mid": mid, "uid": uid, "os": "ios", "ts": ms(when)})
    return (topic, part, offset, arrival or T, payload)


@pytest.fixture
def launch_frame(spark):
    def make(rows):
        return spark.createDataFrame(rows, LAUNCH_MSGS)
    return make


def test_first_launch_keeps_earliest_whatever_the_arrival(spark, launch_frame):
    msgs = launch_frame([
        launch_msg(1, "m1", "2021-05-30 09:15:00"),
        launch_msg(2, "m2", "2021-05-30 23:59:59"),
        launch_msg(3, "m1", "2021-05-30 08:59:59"),
        launch_msg(4, "m2", "2021-05-31 00:00:00"),
        launch_msg(5, "m1", "2021-05-30 11:00:00"),
        launch_msg(6, "m3", "2021-05-31 00:00:00"),
        launch_msg(7, "m3", "2021-05-31 00:00:00"),
        launch_msg(7, "m3", "2021-05-31 00:00:00"),  # a re-read copy
    ])
    first = activity.first_launch(ingest.valid_launches(msgs))
    got = {(r.mid, str(r.log_date)): r.log_hour for r in first.collect()}
    assert got == {("m1", "2021-05-30"): "08", ("m2", "2021-05-30"): "23",
                   ("m2", "2021-05-31"): "00", ("m3", "2021-05-31"): "00"}
    m3 = first.where("mid = 'm3'").collect()
    assert len(m3) == 1
    totals = {str(r.log_date): r.dau for r in activity.dau_total(first).collect()}
    assert totals == {"2021-05-30": 2, "2021-05-31": 2}
    hourly = {(str(r.log_date), r.log_hour): r.dau for r in activity.dau_hourly(first).collect()}
    assert hourly == {("2021-05-30", "08"): 1, ("2021-05-30", "23"): 1, ("2021-05-31", "00"): 2}
    new = {str(r.log_date): r.new_devices for r in activity.new_devices(ingest.valid_launches(msgs)).collect()}
    assert new == {"2021-05-30": 2, "2021-05-31": 1}


def test_ties_go_to_smallest_coordinates(spark, launch_frame):
    msgs = launch_frame([
        launch_msg(9, "m1", "2021-05-30 10:00:00", uid="late-offset"),
        launch_msg(3, "m1", "2021-05-30 10:00:00", uid="early-offset"),
        launch_msg(1, "m1", "2021-05-30 10:00:00", topic="SHOP_STARTUP_IOS", uid="other-topic"),
    ])
    row = activity.first_launch(ingest.valid_launches(msgs)).collect()[0]
    assert row.uid == "early-offset"


def test_reject_reasons(spark, launch_frame):
    msgs = launch_frame([
        launch_msg(1, None, None, raw="replaced by null below"),
        launch_msg(2, None, None, raw='{"mid":"a","ts":1'),
        launch_msg(3, None, None, raw='[1, 2]'),
        launch_msg(4, None, None, raw='{"Mid":"a","ts":1714954266503}'),
        launch_msg(5, None, None, raw='{"mid":null,"ts":1714954266503}'),
        launch_msg(6, None, None, raw='{"mid":"a","ts":"1714954266503"}'),
        launch_msg(7, None, None, raw='{"mid":"a","ts":"yesterday"}'),
        launch_msg(8, None, None, raw='{"mid":"a"}'),
        launch_msg(9, None, None, raw='{"mid":" a","ts":1714954266,"ext":"xxxx"}'),
        launch_msg(10, None, None, raw='{"mid":"a","ts":1.5}'),
    ])
    msgs = msgs.withColumn("payload", F.when(F.col("msg_offset") == 1, F.lit(None)).otherwise(F.col("payload")))
    reasons = {r.msg_offset: r.reason for r in ingest.launch_rejects(msgs).collect()}
    assert reasons == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "missing_mid", 5: "missing_mid",
                       6: "bad_ts", 7: "bad_ts", 8: "bad_ts", 10: "bad_ts"}
    ok = ingest.valid_launches(msgs).collect()
    assert [(r.mid, r.ts, str(r.log_date)) for r in ok] == [(" a", 1714954266, "1970-01-20")]


def _order_entry(pos, images, event_type="INSERT", table="order_info", db="shop", entry="ROWDATA"):
    return ("mysql-bin.000001", pos, T, db, table, entry, event_type, images)


def test_orders_decode_validate_and_count_once(spark):
    def img(i, amount, created):
        return {"id": i, "total_amount": amount, "create_time": created, "order_status": "1001"}

    log = spark.createDataFrame([
        _order_entry(10, [img("1", "10.10", "2021-05-31 01:10:46")]),
        _order_entry(10, [img("1", "10.10", "2021-05-31 01:10:46")]),   # re-delivered
        _order_entry(20, [img("2", "20.20", "2021-05-31 01:59:59")]),
        _order_entry(30, [img("3", "5.00", "2021-05-31 02:00:00")]),
        _order_entry(40, [img("4", "7.00", "2021-05-30 23:59:59")]),
        _order_entry(50, [img("5", "9.00", "not a time"), img("6", "N/A", "2021-05-30 10:00:00"),
                          img("", "1.00", "2021-05-30 10:00:00"), img("7", "1.5", "2021-02-30 10:00:00"),
                          img("8", "1.5", "2021-05-30T10:00:00")]),
        _order_entry(60, [img("9", "1.00", "2021-05-31 03:00:00")], event_type="UPDATE"),
    ], CHANGE_LOG)
    images = ingest.order_insert_images(log)
    table = ingest.order_table(ingest.decode_orders(images))
    gmv = {str(r.create_date): (r.gmv, r.orders) for r in revenue.gmv_total(table).collect()}
    assert gmv == {"2021-05-31": (Decimal("35.30"), 3), "2021-05-30": (Decimal("7.00"), 1)}
    hourly = {r.create_hour: r.gmv for r in revenue.gmv_hourly(table).where("create_date = '2021-05-31'").collect()}
    assert hourly == {"01": Decimal("30.30"), "02": Decimal("5.00")}
    rejects = {r.row_index: r.reason for r in ingest.order_rejects(images).collect()}
    assert rejects == {0: "bad_time", 1: "bad_amount", 2: "missing_id", 3: "bad_time", 4: "bad_time"}


def test_cdc_rules_filter_and_route(spark):
    rules = spark.createDataFrame([("order_info", "INSERT", "T_ORDER"), ("user_info", " insert, Update,INSERT", "T_USER"),
                                   ("province", "", "T_PROV")], CDC_RULES)
    expanded = {(r.table_name, r.event_type) for r in cdc.rule_expansion(rules).collect()}
    assert expanded == {("order_info", "INSERT"), ("user_info", "INSERT"), ("user_info", "UPDATE")}
    log = spark.createDataFrame([
        _order_entry(1, [{"id": "1"}, {"id": "2"}]),
        _order_entry(2, [{"id": "1", "x": None}], event_type="UPDATE"),
        _order_entry(3, [{"user_id": "u", "login_name": "a"}], table="user_info"),
        _order_entry(4, [{"user_id": "u", "user_age": "41"}], table="user_info", event_type="UPDATE"),
        _order_entry(5, [], table="order_detail"),
        _order_entry(6, [{"id": "1"}], table="province"),
        _order_entry(7, [{"id": "1"}], db="shop_audit"),
        ("mysql-bin.000001", 8, T, "", None, "TRANSACTIONBEGIN", None, []),
    ], CHANGE_LOG)
    routed = cdc.capture(log, rules).collect()
    assert sorted((r.topic, r.binlog_pos, r.row_index) for r in routed) == [
        ("T_ORDER", 1, 0), ("T_ORDER", 1, 1), ("T_USER", 3, 0), ("T_USER", 4, 0)]
    assert json.loads([r for r in routed if r.binlog_pos == 1 and r.row_index == 1][0].payload) == {"id": "2"}
    users = cdc.latest_users(log).collect()
    assert [(u.user_id, u.login_name, u.user_age) for u in users] == [("u", None, 41)]


def _events(spark, rows):
    full = [("SHOP_EVENT", 0, i, T, "event", mid, uid, "ios", "shop", "a", evid, "p", "n", item,
             ms("2021-05-30 10:00:00") + i) for i, (mid, uid, evid, item) in enumerate(rows)]
    return ingest.events_from_log(spark.createDataFrame(full, EVENT_LOG))


def test_coupon_alert_thresholds(spark):
    ev = _events(spark, [
        ("d1", "u1", "coupon", "i1"), ("d1", "u2", "coupon", "i2"), ("d1", "u3", "coupon", "i1"),
        ("d2", "u1", "coupon", "i1"), ("d2", "u2", "coupon", "i1"), ("d2", "u3", "coupon", "i1"),
        ("d2", "u1", "clickItem", "i1"),
        ("d3", "u1", "coupon", "i1"), ("d3", "u1", "coupon", "i1"), ("d3", "u2", "view", None),
        ("d4", "u1", "view", None),
        ("d5", "u1", "coupon", "i1"), ("d5", "u2", "Coupon", "i1"), ("d5", None, "coupon", "i1"),
    ])
    at3 = alerts.coupon_alerts(ev, 3)
    at1 = alerts.coupon_alerts(ev, 1)
    def count(df):
        return {r.mid: r["count"] for r in df.groupBy("mid").count().collect()}

    assert count(at3) == {"d1": 60}
    assert count(at1) == {"d1": 60, "d3": 60, "d5": 60}
    docs = alerts.alerts_per_minute(at3).collect()
    assert len(docs) == 6
    d1 = [r for r in at3.collect()][0]
    assert d1.uids == ["u1", "u2", "u3"] and d1.item_ids == ["i1", "i2"] and d1.events == ["coupon"] * 3
    assert docs[0].doc_id.startswith("d12021-05-30 10:0")


def test_rolling_windows_small(spark, launch_frame):
    msgs = launch_frame([launch_msg(1, "m1", "2021-05-30 10:00:00"), launch_msg(2, "m1", "2021-05-30 10:00:05"),
                         launch_msg(3, "m2", "2021-05-30 10:30:00")])
    w = windows.rolling_unique_devices(ingest.valid_launches(msgs))
    counts = [r.cnt for r in w.collect()]
    assert len(counts) == 540 and counts.count(2) == 180 and counts.count(1) == 360
    approx = windows.approx_unique_devices(ingest.valid_launches(msgs)).collect()
    assert len(approx) == 540
    line = windows.window_report(w).orderBy("window_start").first().line
    assert line.startswith("window [") and "is triggered. cnt: 1" in line


def test_sale_search_and_bands(spark):
    lines = spark.createDataFrame(
        [("l1", "o1", "s1", "red  widget ", "b", Decimal("2.00"), 3, ""), ("l2", "o1", "s2", "Red Ring", "b", None, 1, ""),
         ("l3", "o2", "s3", "保温杯500ml", "b", Decimal("1.00"), None, ""), ("l4", "o3", "s1", "RED WIDGET", "b", Decimal("2.00"), 1, "")],
        "order_detail_id STRING, order_id STRING, sku_id STRING, sku_name STRING, sku_tm_id STRING, "
        "sku_price DECIMAL(18,2), sku_num BIGINT, create_time STRING")
    orders = spark.createDataFrame([("o1", "u1", dt.date(2021, 5, 31)), ("o2", "u2", dt.date(2021, 5, 31)),
                                    ("o3", "u9", dt.date(2021, 5, 31))],
                                   "id STRING, user_id STRING, create_date DATE")
    users = spark.createDataFrame([("u1", "F", 19, 1), ("u2", "m", 31, 2)],
                                  "user_id STRING, user_gender STRING, user_age INT, user_level INT")
    detail = sales.sale_detail(lines, orders, users)
    day = dt.date(2021, 5, 31)
    assert {r.order_detail_id for r in sales.search(detail, day, "widget  RED red").collect()} == {"l1", "l4"}
    assert {r.order_detail_id for r in sales.search(detail, day, "").collect()} == {"l1", "l2", "l3", "l4"}
    assert {r.order_detail_id for r in sales.search_substring(detail, day, "保温杯").collect()} == {"l3"}
    bands = {r.band: r.matches for r in sales.age_bands(sales.search(detail, day, "")).collect()}
    assert bands == {"<20": 2, ">30": 1, "unknown": 1}
    page = sales.page(sales.search(detail, day, ""), offset=3, size=5).collect()
    assert [(r.order_detail_id, r.total) for r in page] == [("l4", 4)]
    assert sales.page(sales.search(detail, day, ""), offset=10, size=5).count() == 0
    summary = {(r.user_id, r.sku_id): (r.sku_num, r.order_count, r.order_amount)
               for r in sales.user_sku_summary(detail).collect()}
    assert summary[("u1", "s1")] == (3, 1, Decimal("6.00"))
    assert summary[("u2", "s3")] == (None, 1, None)


def test_reports_fill_and_compare(spark):
    hourly = spark.createDataFrame([(dt.date(2021, 5, 31), "01", 2), (dt.date(2021, 5, 30), "04", 1)],
                                   "log_date DATE, log_hour STRING, dau BIGINT")
    series = reports.hourly_series("dau", hourly, None)
    tvy = {r.hour: (r.today, r.yesterday) for r in reports.today_vs_yesterday(series, dt.date(2021, 5, 31)).collect()}
    assert tvy == {"01": (2.0, None), "04": (None, 1.0)}
    filled = reports.hourly_zero_fill(reports.today_vs_yesterday(series, dt.date(2021, 5, 31))).collect()
    assert len(filled) == 24 and sum(r.today for r in filled) == 2.0
    with pytest.raises(ValueError):
        reports.check_metric("new_mid")
    cum = activity.dau_cumulative(hourly).where("log_date = '2021-05-31'").orderBy("log_hour").collect()
    assert [r.cum_dau for r in cum][:3] == [0, 2, 2] and cum[-1].cum_dau == 2
    daily = spark.createDataFrame([(dt.date(2021, 5, 1), 10.0), (dt.date(2021, 5, 3), 5.0)], "day DATE, value DOUBLE")
    dod = {str(r.day): (r.value, r.pct_change) for r in reports.day_over_day(daily, True).collect()}
    assert dod == {"2021-05-01": (10.0, None), "2021-05-02": (0.0, -100.0), "2021-05-03": (5.0, None)}


def test_after_images_keep_text_and_nulls(spark):
    name = '保温杯 "RED"  Widget\n' + "x" * 5000
    image = {"id": "1", "sku_name": name, "note": None, "price": "9.90"}
    log = spark.createDataFrame([_order_entry(1, [image, {"id": "2"}], table="order_detail")], CHANGE_LOG)
    rules = spark.createDataFrame([("order_detail", "INSERT", "T_DETAIL")], CDC_RULES)
    out = sorted(cdc.capture(log, rules).collect(), key=lambda r: r.row_index)
    assert [r.row_index for r in out] == [0, 1]
    assert json.loads(out[0].payload) == image and json.loads(out[1].payload) == {"id": "2"}


def test_topic_sources_partition_the_messages(spark, launch_frame):
    from shoplens.sources import topics
    msgs = launch_frame([
        launch_msg(1, "a", "2021-05-30 10:00:00"), launch_msg(1, "a", "2021-05-30 10:00:00"),
        launch_msg(2, "a", "2021-05-30 10:00:00"),  # producer retry: another message
        launch_msg(1, "b", "2021-05-30 10:00:00", topic="SHOP_STARTUP_IOS"),
        launch_msg(1, "c", "2021-05-30 10:00:00", topic="APP_STARTUP_LEGACY"),
        launch_msg(3, None, None, raw="not json at all"),  # made-up broken payload
    ])
    per_topic = sum(topics.topic_source(msgs, t).count() for t in
                    ["SHOP_STARTUP", "SHOP_STARTUP_IOS", "APP_STARTUP_LEGACY"])
    assert per_topic == topics.distinct_messages(msgs).count() == 5
    assert topics.topic_source(msgs, "shop_startup").count() == 0
    assert topics.topic_pattern_source(msgs).count() == 4
    assert topics.topic_pattern_source(msgs, "SHOP_STARTUP").count() == 3


def test_order_reject_image_is_the_row_as_json(spark):
    image = {"id": "", "total_amount": "1.00", "create_time": None}
    log = spark.createDataFrame([_order_entry(5, [image]), _order_entry(5, [image])], CHANGE_LOG)
    rejects = ingest.order_rejects(ingest.order_insert_images(log)).collect()
    assert len(rejects) == 1 and rejects[0].reason == "missing_id"
    assert json.loads(rejects[0].image) == image


def test_more_messages_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(topics, "MESSAGES_PER_TASK", 10)
    place = F.col("id") % 390  # the last ten are copies of the first
    messages = spark.range(400).select(
        F.concat(F.lit("t"), place % 2).alias("topic"), (place % 3).cast("int").alias("part_no"), place.alias("msg_offset"),
        F.lit("{}").alias("payload"))
    once = topics.distinct_messages(messages)
    assert once.rdd.getNumPartitions() == 41
    assert once.count() == 390


def test_evidence_changes_where_an_event_enters_or_leaves_the_window(spark):
    at = ms("2021-05-30 10:00:00")
    rows = [("SHOP_EVENT", 0, i, T, "event", "d", f"u{i}", "ios", "shop", "a", evid, "p", "n", "i", at + i * 150_000)
            for i, evid in enumerate(["coupon", "clickItem"])]
    found = alerts.coupon_evidence(ingest.events_from_log(spark.createDataFrame(rows, EVENT_LOG))).withColumn(
        "start", (F.unix_millis("window_start") - at) / 5000).orderBy("start").collect()
    assert [r.start for r in found] == list(range(-59, 31))
    assert [r.events for r in found] == [["coupon"]] * 30 + [["coupon", "clickItem"]] * 30 + [["clickItem"]] * 30
    assert [r.browsed for r in found] == [False] * 30 + [True] * 60
    assert [r.uids for r in found] == [["u0"]] * 60 + [[]] * 30
