"""Dashboard reports combining activity, revenue and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity, reports
from shoplens.plans import events, launches, orders

DEFAULT_REPORT_DATE = dt.date(2024, 5, 8)


def _series(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    if reports.check_metric(metric) == "dau":
        return reports.hourly_series(metric, launches.dau_hourly(spark, folder), None)
    return reports.hourly_series(metric, None, orders.gmv_hourly(spark, folder))


def hourly_map(spark: SparkSession, folder: str, metric: str = "dau") -> DataFrame:
    return reports.hourly_map(_series(spark, folder, metric))


def today_vs_yesterday(spark: SparkSession, folder: str, metric: str = "dau",
                       day=DEFAULT_REPORT_DATE) -> DataFrame:
    return reports.today_vs_yesterday(_series(spark, folder, metric), day)


def hourly_zero_fill(spark: SparkSession, folder: str, metric: str = "dau",
                     day=DEFAULT_REPORT_DATE) -> DataFrame:
    return reports.hourly_zero_fill(today_vs_yesterday(spark, folder, metric, day))


def _daily_activity(spark: SparkSession, folder: str):
    """(dau_total, new_devices, launch_activity) from one decode of the launches.
    A device with a launch on a day is active that day, so dau is the activity's
    distinct devices."""
    per_device = activity.device_days(launches.launches(spark, folder))
    act = activity.activity_from_device_days(per_device)
    dau = act.select("log_date", F.col("devices").alias("dau"))
    return dau, activity.new_devices_from_device_days(per_device), act


def headline_totals(spark: SparkSession, folder: str, day=DEFAULT_REPORT_DATE) -> DataFrame:
    dau, new, _ = _daily_activity(spark, folder)
    return reports.headline_totals(day, dau, new, orders.gmv_total(spark, folder))


def day_over_day(spark: SparkSession, folder: str, metric: str = "dau") -> DataFrame:
    if reports.check_metric(metric) == "dau":
        daily = launches.dau_total(spark, folder).selectExpr("log_date AS day", "CAST(dau AS DOUBLE) AS value")
        return reports.day_over_day(daily, missing_as_zero=True)
    daily = orders.gmv_total(spark, folder).selectExpr("create_date AS day", "CAST(gmv AS DOUBLE) AS value")
    return reports.day_over_day(daily, missing_as_zero=False)


def daily_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    dau, new, act = _daily_activity(spark, folder)
    return reports.daily_kpi_summary(dau, new, act, orders.gmv_total(spark, folder),
                                     events.alert_days(spark, folder))
