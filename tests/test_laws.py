"""Invariants between related jobs, on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans import events, launches, orders, reports

DAY = dt.date(2024, 5, 8)


def _within(est: float, exact: int) -> bool:
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_sketch_estimates_within_tolerance(spark, sf001):
    exact = {r.window_start: r.cnt for r in launches.rolling_unique_devices(spark, sf001).collect()}
    approx = {r.window_start: r.cnt_est for r in launches.approx_unique_devices(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(_within(approx[k], v) for k, v in exact.items())
    dau = {r.log_date: r.dau for r in launches.dau_total(spark, sf001).collect()}
    est = {r.log_date: r.dau_est for r in launches.approx_daily_devices(spark, sf001).collect()}
    assert set(dau) == set(est) and all(_within(est[k], v) for k, v in dau.items())


def test_activity_laws(spark, sf001):
    dau = {r.log_date: r.dau for r in launches.dau_total(spark, sf001).collect()}
    hourly = launches.dau_hourly(spark, sf001).groupBy("log_date").agg(F.sum("dau").alias("s")).collect()
    assert {r.log_date: r.s for r in hourly} == dau
    cum = launches.dau_cumulative(spark, sf001).where("log_hour = '23'").collect()
    assert {r.log_date: r.cum_dau for r in cum} == dau
    act = {r.log_date: (r.launches, r.devices) for r in launches.launch_activity(spark, sf001).collect()}
    assert {k: v[1] for k, v in act.items()} == dau and all(a >= d for a, d in act.values())
    new = launches.new_devices(spark, sf001).agg(F.sum("new_devices")).first()[0]
    assert new == launches.ingest_launches(spark, sf001).select("mid").distinct().count()
    seen = launches.seen_devices(spark, sf001).count()
    assert seen == launches.first_launch(spark, sf001).count()


@pytest.mark.parametrize("metric", ["dau", "order_amount"])
def test_report_laws(spark, sf001, metric):
    filled = reports.hourly_zero_fill(spark, sf001, metric, DAY).collect()
    assert len(filled) == 24 and [r.hour for r in sorted(filled)] == [f"{h:02d}" for h in range(24)]
    if metric == "dau":
        total = launches.dau_total(spark, sf001).where(F.col("log_date") == DAY).first().dau
    else:
        total = float(orders.gmv_total(spark, sf001).where(F.col("create_date") == DAY).first().gmv)
    assert sum(r.today for r in filled) == pytest.approx(total)
    rows = sorted(reports.headline_totals(spark, sf001, DAY).collect(), key=lambda r: r.pos)
    assert [(r.pos, r.id) for r in rows] == [(1, "dau"), (2, "new_mid"), (3, "order_amount")]
    head = {r.id: r.value for r in rows}
    if metric == "dau":
        assert head["dau"] == total
    with pytest.raises(ValueError):
        reports.today_vs_yesterday(spark, sf001, "new_mid", DAY)


def test_empty_day_headline(spark, sf001):
    head = {r.id: r.value for r in reports.headline_totals(spark, sf001, dt.date(2030, 1, 1)).collect()}
    assert head == {"dau": 0.0, "new_mid": 0.0, "order_amount": None}


def test_sale_laws(spark, sf001):
    every = orders.sale_search(spark, sf001, DAY, "").count()
    red = orders.sale_search(spark, sf001, DAY, "RED  red").count()
    assert red == orders.sale_search(spark, sf001, DAY, "red").count() <= every
    whole = {r.order_detail_id for r in orders.sale_search(spark, sf001, DAY, "red").collect()}
    part = {r.order_detail_id for r in orders.sale_search_substring(spark, sf001, DAY, "red").collect()}
    assert whole <= part
    page = orders.sale_page(spark, sf001, DAY, "", 5, 7).collect()
    ids = sorted(r.order_detail_id for r in orders.sale_search(spark, sf001, DAY, "").collect())
    assert [r.order_detail_id for r in page] == ids[5:12] and {r.total for r in page} == {every}
    for split in (orders.sale_age_bands(spark, sf001, DAY, ""), orders.sale_gender_split(spark, sf001, DAY, "")):
        rows = split.collect()
        assert sum(r.matches for r in rows) == every and sum(r.share for r in rows) == pytest.approx(1.0)


def test_revenue_and_alert_laws(spark, sf001):
    total = {r.create_date: r.gmv for r in orders.gmv_total(spark, sf001).collect()}
    hourly = orders.gmv_hourly(spark, sf001).groupBy("create_date").agg(F.sum("gmv").alias("g")).collect()
    assert {r.create_date: r.g for r in hourly} == total
    keys3 = {(r.mid, r.window_start) for r in events.coupon_alerts(spark, sf001, 3).collect()}
    keys1 = {(r.mid, r.window_start) for r in events.coupon_alerts(spark, sf001, 1).collect()}
    assert keys3 <= keys1 and len(keys1) > len(keys3)
    region = orders.sales_by_region(spark, sf001).agg(F.sum("orders")).first()[0]
    assert region == orders.order_table(spark, sf001).count()


def test_breakdown_laws(spark, sf001):
    dau = {r.log_date: r.dau for r in launches.dau_total(spark, sf001).collect()}
    act = {r.log_date: r.launches for r in launches.launch_activity(spark, sf001).collect()}
    by = launches.dau_by_channel(spark, sf001).groupBy("log_date").agg(
        F.sum("devices").alias("d"), F.sum("launches").alias("n")).collect()
    assert all(r.d >= dau[r.log_date] and r.n == act[r.log_date] for r in by)
    docs = events.alerts_per_minute(spark, sf001)
    summary = events.alert_summary(spark, sf001).collect()
    assert sum(r.alerts for r in summary) == docs.count()
    assert all(r.accounts >= 3 for r in summary)


def test_daily_digest_matches_its_parts(spark, sf001):
    got = sorted(tuple(r) for r in reports.daily_kpi_summary(spark, sf001).collect())
    dau = {r.log_date: r.dau for r in launches.dau_total(spark, sf001).collect()}
    new = {r.log_date: r.new_devices for r in launches.new_devices(spark, sf001).collect()}
    act = {r.log_date: r.launches for r in launches.launch_activity(spark, sf001).collect()}
    gmv = {r.create_date: (r.orders, r.gmv) for r in orders.gmv_total(spark, sf001).collect()}
    alerts = {}
    for r in events.alerts_per_minute(spark, sf001).collect():
        alerts[r.alert_date] = alerts.get(r.alert_date, 0) + 1
    days = set(dau) | set(gmv) | set(alerts)
    want = sorted((d, dau.get(d, 0), new.get(d, 0), act.get(d, 0), gmv.get(d, (0, None))[0],
                   gmv.get(d, (0, None))[1], alerts.get(d, 0)) for d in days)
    assert got == want
