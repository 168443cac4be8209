"""A day's dashboard from the stored tables of the live jobs.

The first-launch, order and alert tables are kept up to date by their streams, so a report
reads the folders of two days instead of decoding the raw history.  Whether a device is new, or
whether an order was first inserted on another day, needs a look at earlier days: only at the
keys of the devices and orders of these two, without moving the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity, ingest, revenue
from shoplens.sources import stores

DEFAULT_DAY = dt.date(2024, 5, 8)
ALL_HOURS = ["dau", "new_mid", "order_amount", "alerts"]
BY_HOUR = ["dau", "order_amount"]


def orders_of_days(spark: SparkSession, orders_root: str, days: list[dt.date]) -> DataFrame:
    """(create_date, create_hour, total_amount) of the stored orders created on ``days``."""
    versions = stores.order_store(spark, orders_root).versions()
    own = F.coalesce(F.col("create_date").isin(days), F.lit(False))
    found = versions.where(own)
    elsewhere = versions.where(~own).join(found.select("id").distinct(), "id", "left_semi")
    first = ingest.order_table(found.unionByName(elsewhere), ["create_date", "create_hour", "total_amount"])
    return first.where(F.col("create_date").isin(days))


def new_devices_of_days(spark: SparkSession, launches_root: str, days: list[dt.date]) -> DataFrame:
    """(log_date, new_devices) for ``days``, which must follow each other."""
    seen = stores.first_launch_store(spark, launches_root).versions().select("mid", "log_date")
    present = seen.where(F.col("log_date").isin(days)).select("mid").distinct()
    return activity.new_devices(seen.where(F.col("log_date") <= max(days)).join(present, "mid", "left_semi")).where(
        F.col("log_date").isin(days))


def dashboard(spark: SparkSession, launches_root: str, orders_root: str, alerts_root: str, day=DEFAULT_DAY) -> DataFrame:
    """(metric, hour, today, yesterday): 4 figures for the whole day and 2 for each of its 24 hours.

    Figures are 0 where nothing happened, but a day without orders has no ``order_amount``."""
    day = dt.date.fromisoformat(str(day))
    days = [day - dt.timedelta(days=1), day]
    first = stores.first_launch_store(spark, launches_root).read(only=days)
    orders = orders_of_days(spark, orders_root, days)
    alerts = stores.live_alert_store(spark, alerts_root).read(only=days).where("NOT removed")

    def figures(df: DataFrame, metric: str, day_col: str, value: str, hour_col: str | None = None) -> DataFrame:
        return df.select(F.lit(metric).alias("metric"), F.col(hour_col).alias("hour") if hour_col else F.lit("all").alias("hour"),
                         F.col(day_col).alias("day"), F.col(value).cast("double").alias("value"))

    rows = [figures(activity.dau_total(first), "dau", "log_date", "dau"),
            figures(activity.dau_hourly(first), "dau", "log_date", "dau", "log_hour"),
            figures(new_devices_of_days(spark, launches_root, days), "new_mid", "log_date", "new_devices"),
            figures(revenue.gmv_total(orders), "order_amount", "create_date", "gmv"),
            figures(revenue.gmv_hourly(orders), "order_amount", "create_date", "gmv", "create_hour"),
            figures(alerts.groupBy("alert_date").agg(F.count("*").alias("n")), "alerts", "alert_date", "n")]
    stacked = rows[0]
    for more in rows[1:]:
        stacked = stacked.unionByName(more)
    values = stacked.groupBy("metric", "hour").agg(*[
        F.max(F.when(F.col("day") == F.lit(d), F.col("value"))).alias(name) for name, d in zip(("yesterday", "today"), days)])
    cells = [(m, "all") for m in ALL_HOURS] + [(m, h) for m in BY_HOUR for h in activity.HOURS]
    wanted = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(h).alias("hour")) for m, h in cells])))
    zero = F.when((F.col("metric") != "order_amount") | (F.col("hour") != "all"), F.lit(0.0))
    return wanted.join(values, ["metric", "hour"], "left").select(
        "metric", "hour", *[F.coalesce(c, zero).alias(c) for c in ("today", "yesterday")])
