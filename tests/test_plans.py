"""Plan checks: no Python evaluation, filters reach the scan, day reads prune folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.operators import alerts
from shoplens.plans import events, launches, orders, reports

JOBS = [launches.first_launch, launches.rolling_unique_devices, launches.approx_unique_devices,
        events.coupon_evidence, events.coupon_alerts, orders.sale_detail, orders.gmv_total,
        orders.cdc_route, reports.daily_kpi_summary, reports.headline_totals]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_filters_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(launches.topic_source(spark, sf0001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,SHOP_STARTUP)]" in plan
    plan = _plan(orders.ingest_orders(spark, sf0001))
    assert "EqualTo(table_name,order_info)" in plan and "EqualTo(event_type,INSERT)" in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_evidence_of_alerts_is_gathered_without_shuffling_all_events(spark, tmp_path):
    start = dt.datetime(2021, 5, 30, tzinfo=dt.timezone.utc)
    ms = int(start.timestamp() * 1000)
    rows = spark.range(30_000).select(  # made up: one device with a burst of claims, many that only view
        F.lit("SHOP_EVENT").alias("topic"), F.lit(0).alias("part_no"), F.col("id").alias("msg_offset"), F.lit(start).alias("arrival_ts"),
        F.lit("event").alias("type"), F.when(F.col("id") < 3, "d").otherwise(F.concat(F.lit("v"), "id")).alias("mid"),
        F.concat(F.lit("u"), "id").alias("uid"), *[F.lit("x").alias(c) for c in ("os", "appid", "area")],
        F.when(F.col("id") < 3, "coupon").otherwise("view").alias("evid"), *[F.lit("x").alias(c) for c in ("pgid", "npgid", "itemid")],
        (F.col("id") + ms).alias("ts"))
    rows.write.parquet(str(tmp_path / "event_log.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # far less than the events take
    try:
        found = events.coupon_alerts(spark, str(tmp_path))
        plan = _plan(found)
        assert "LeftSemi" in plan and "SortMergeJoin" not in plan
        assert [(r.mid, r.uids, r.events) for r in found.collect()] == [("d", ["u0", "u1", "u2"], ["coupon"] * 3)] * 60
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_claims_and_clicks_are_found_in_one_pass_over_the_events(spark, tmp_path):
    """Made-up claims of three accounts on each device, one also clicked; claims without an account and copies change nothing."""
    rows = [(mid, uid, "coupon", 1_700_000_000_000) for mid in ("d1", "d2") for uid in ("u1", "u2", "u3", "u3", None)]
    rows += [("d2", None, "clickItem", 1_700_000_000_000), ("d1", "u1", None, 1_700_000_000_000)]
    spark.createDataFrame(rows, "mid STRING, uid STRING, evid STRING, ts BIGINT").write.parquet(str(tmp_path / "events"))
    found = alerts.alert_windows(spark.read.parquet(str(tmp_path / "events")))
    assert _plan(found).count("FileScan") == 1
    assert {r.mid for r in found.collect()} == {"d1"} and found.count() == 60
