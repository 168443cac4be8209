"""Dashboard reports: hourly maps, today against yesterday, zero-filled charts,
headline totals, day-over-day change and the daily digest.

Inputs are the small per-day and per-hour aggregates of the other operators, so
the windows and joins here run over at most (days x 24) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

METRICS = ("dau", "order_amount")


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return metric


def hourly_series(metric: str, dau_hourly: DataFrame | None, gmv_hourly: DataFrame | None) -> DataFrame:
    """(day, hour, value DOUBLE) rows of one metric."""
    if check_metric(metric) == "dau":
        return dau_hourly.select(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"),
                                 F.col("dau").cast("double").alias("value"))
    return gmv_hourly.select(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"),
                             F.col("gmv").cast("double").alias("value"))


def hourly_map(series: DataFrame) -> DataFrame:
    """One row per day: hour -> value map of the hours present (at most 24)."""
    entries = F.array_sort(F.collect_list(F.struct("hour", "value")))
    return series.groupBy("day").agg(F.map_from_entries(entries).alias("hour_values"))


def _as_date(day) -> F.Column:
    return F.lit(day).cast("date") if not isinstance(day, str) else F.to_date(F.lit(day))


def today_vs_yesterday(series: DataFrame, day) -> DataFrame:
    """Per hour present on ``day`` or the day before: today and yesterday values.
    One scan of both days; the date filter reaches the scan of stored tables."""
    d = _as_date(day)
    both = series.where(F.col("day").isin(d, F.date_sub(d, 1)))
    return both.groupBy("hour").agg(
        F.max(F.when(F.col("day") == d, F.col("value"))).alias("today"),
        F.max(F.when(F.col("day") == F.date_sub(d, 1), F.col("value"))).alias("yesterday"))


def hourly_zero_fill(tvy: DataFrame) -> DataFrame:
    """All 24 hours, missing or null values as 0."""
    spark = tvy.sparkSession
    hours = spark.range(1).select(F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))).alias("hour"))
    return hours.join(tvy, "hour", "left").select(
        "hour", F.coalesce("today", F.lit(0.0)).alias("today"),
        F.coalesce("yesterday", F.lit(0.0)).alias("yesterday"))


def headline_totals(day, dau_total: DataFrame, new_devices: DataFrame, gmv_total: DataFrame) -> DataFrame:
    """Three ordered rows for one day: dau (0 if none), new_mid (0 if none) and
    order_amount (null if no order).  Each is a global aggregate over the day's
    rows, so an empty day still gives its row."""
    d = _as_date(day)
    dau = dau_total.where(F.col("log_date") == d).agg(
        F.coalesce(F.sum("dau"), F.lit(0)).cast("double").alias("value"))
    new = new_devices.where(F.col("log_date") == d).agg(
        F.coalesce(F.sum("new_devices"), F.lit(0)).cast("double").alias("value"))
    gmv = gmv_total.where(F.col("create_date") == d).agg(F.sum("gmv").cast("double").alias("value"))

    def tag(df, pos, key, name):
        return df.select(F.lit(pos).alias("pos"), F.lit(key).alias("id"), F.lit(name).alias("name"), "value")

    return (tag(dau, 1, "dau", "Daily active devices")
            .unionByName(tag(new, 2, "new_mid", "New devices"))
            .unionByName(tag(gmv, 3, "order_amount", "Order amount")))


def day_over_day(daily: DataFrame, missing_as_zero: bool) -> DataFrame:
    """``daily`` is (day, value).  Every calendar day from the first to the last is
    listed; pct_change is against the previous day, null on the first day, when a
    value is null, or when the previous value is 0."""
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left")
    value = F.coalesce(F.col("value"), F.lit(0.0)) if missing_as_zero else F.col("value")
    filled = filled.select("day", value.cast("double").alias("value"))
    prev = F.lag("value").over(Window.orderBy("day"))
    pct = F.when(prev.isNotNull() & (prev != 0) & F.col("value").isNotNull(),
                 (F.col("value") - prev) / prev * 100)
    return filled.select("day", "value", pct.alias("pct_change"))


def daily_kpi_summary(dau_total: DataFrame, new_devices: DataFrame, launch_activity: DataFrame,
                      gmv_total: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per day present in dau_total, gmv_total or the alert documents.

    The per-day figures are stacked and folded with one group-by on the day,
    instead of a chain of joins."""
    parts = [
        dau_total.select(F.col("log_date").alias("day"), "dau"),
        new_devices.select(F.col("log_date").alias("day"), "new_devices"),
        launch_activity.select(F.col("log_date").alias("day"), "launches"),
        gmv_total.select(F.col("create_date").alias("day"), "orders", "gmv"),
        alerts.groupBy(F.col("alert_date").alias("day")).agg(F.count(F.lit(1)).alias("alerts")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    folded = stacked.groupBy("day").agg(*[F.max(c).alias(c) for c in
                                          ["dau", "new_devices", "launches", "orders", "gmv", "alerts"]])
    present = F.col("dau").isNotNull() | F.col("orders").isNotNull() | F.col("alerts").isNotNull()

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return folded.where(present).select("day", z("dau"), z("new_devices"), z("launches"), z("orders"),
                                        F.col("gmv").cast("decimal(28,2)").alias("gmv"), z("alerts"))
