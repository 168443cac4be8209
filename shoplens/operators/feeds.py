"""Hourly health of message feeds: how much arrived, how often again, what was rejected or late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ingest import IMAGE_COORDINATES, classify_launches, classify_orders
from shoplens.sources.topics import COORDINATES

LATE_AFTER_US = 2_000_000  # the delay that the live windows wait for


def is_late(arrived: Column, made_ms: Column) -> Column:
    """Whether ``arrived`` is over LATE_AFTER_US after a time in epoch milliseconds, which may be
    any whole number: it is never multiplied, so it can't overflow."""
    return made_ms <= F.floor((F.unix_micros(arrived) - LATE_AFTER_US - 1) / 1000)


def hourly_counts(feed: str, rows: DataFrame, key: list[str], rejected: Column, made_ms: Column) -> DataFrame:
    """Counts per hour of ``arrival_ts`` of one feed.  A message counts once, in the hour of its first
    arrival; every copy counts as received in its own."""
    hour = F.date_trunc("hour", "arrival_ts").alias("arrival_hour")
    received = rows.groupBy(hour).agg(F.count("*").alias("received"))
    late = ~rejected & F.coalesce(is_late(F.col("arrival_ts"), made_ms), F.lit(False))
    once = rows.groupBy(*key).agg(F.min(F.struct("arrival_ts", rejected.alias("rejected"), late.alias("late"))).alias("first"))
    messages = once.select("first.*").groupBy(hour).agg(
        F.count("*").alias("messages"), F.count_if("rejected").alias("rejected"), F.count_if("late").alias("late"))
    return received.join(messages, "arrival_hour", "left").withColumn("feed", F.lit(feed))


def feed_health(launch_messages: DataFrame, event_log: DataFrame, order_images: DataFrame) -> DataFrame:
    """One row per feed and hour, from the feed's first hour to its last, quiet hours included.

    Launches are judged by their payload, events by having a device and a time, and order images
    by the checks on orders; an image arrives when its change was executed."""
    launches = classify_launches(launch_messages)
    orders = classify_orders(order_images).withColumnRenamed("exec_ts", "arrival_ts")
    created = F.unix_millis(F.concat("create_time", F.lit("Z")).try_cast("timestamp"))
    counts = reduce(DataFrame.unionByName, [
        hourly_counts("launch", launches, COORDINATES, F.col("reason").isNotNull(), F.col("ts")),
        hourly_counts("event", event_log, COORDINATES, F.col("mid").isNull() | F.col("ts").isNull(), F.col("ts")),
        hourly_counts("order", orders, IMAGE_COORDINATES, F.col("reason").isNotNull(), created)])
    names = ["received", "messages", "rejected", "late"]
    # A feed's hours are few: they are gathered, and the gaps between them filled.
    hours = counts.groupBy("feed").agg(
        F.map_from_entries(F.collect_list(F.struct("arrival_hour", F.struct(*names)))).alias("known"),
        F.sequence(F.min("arrival_hour"), F.max("arrival_hour"), F.expr("INTERVAL 1 HOUR")).alias("span"))
    return hours.select("feed", "known", F.explode("span").alias("arrival_hour")).select(
        "feed", "arrival_hour", *[F.coalesce(F.col("known")[F.col("arrival_hour")][n], F.lit(0)).alias(n) for n in names])
