"""Jobs over the launch topics: message sources, decoding, first launches and
every activity figure derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity, ingest, windows
from shoplens.sources import topics
from shoplens.sources.tables import read_table

DEFAULT_REPORT_DATE = dt.date(2024, 5, 8)
DEFAULT_CUTOFF = dt.datetime(2024, 5, 9, 0, 0, 0, tzinfo=dt.timezone.utc)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "launch_msgs")


def launches(spark: SparkSession, folder: str, pattern: str = topics.DEFAULT_LAUNCH_PATTERN,
             dedupe: bool = False) -> DataFrame:
    """Valid launches of the subscribed topics.  Most activity figures ignore
    message copies (minimums, distinct counts), so they skip the dedupe shuffle."""
    msgs = topics.topic_pattern_source(_messages(spark, folder), pattern, dedupe=dedupe)
    return ingest.valid_launches(msgs)


def topic_source(spark: SparkSession, folder: str,
                 topic: str = topics.DEFAULT_LAUNCH_TOPIC) -> DataFrame:
    return topics.topic_source(_messages(spark, folder), topic)


def topic_pattern_source(spark: SparkSession, folder: str,
                         pattern: str = topics.DEFAULT_LAUNCH_PATTERN) -> DataFrame:
    return topics.topic_pattern_source(_messages(spark, folder), pattern)


def ingest_launches(spark: SparkSession, folder: str,
                    pattern: str = topics.DEFAULT_LAUNCH_PATTERN) -> DataFrame:
    return launches(spark, folder, pattern, dedupe=True)


def launch_rejects(spark: SparkSession, folder: str,
                   pattern: str = topics.DEFAULT_LAUNCH_PATTERN) -> DataFrame:
    msgs = topics.topic_pattern_source(_messages(spark, folder), pattern, dedupe=False)
    return ingest.launch_rejects(msgs)


def first_launch(spark: SparkSession, folder: str) -> DataFrame:
    return activity.first_launch(launches(spark, folder))


def dau_total(spark: SparkSession, folder: str) -> DataFrame:
    return activity.dau_total(first_launch(spark, folder))


def dau_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return activity.dau_hourly(first_launch(spark, folder))


def dau_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return activity.dau_cumulative(dau_hourly(spark, folder))


def new_devices(spark: SparkSession, folder: str) -> DataFrame:
    return activity.new_devices(launches(spark, folder))


def new_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.new_accounts(launches(spark, folder))


def launch_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.launch_activity(launches(spark, folder))


def launch_activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return activity.launch_activity_hourly(launches(spark, folder))


def seen_devices(spark: SparkSession, folder: str) -> DataFrame:
    return activity.seen_devices(launches(spark, folder))


def unseen_launches(spark: SparkSession, folder: str,
                    cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Launches arriving at or after ``cutoff`` (UTC) whose (event day, device) was
    not seen among launches that arrived before it.  The arrival split is decided
    on the raw messages, so it prunes by arrival time before decoding."""
    msgs = topics.topic_pattern_source(_messages(spark, folder), topics.DEFAULT_LAUNCH_PATTERN,
                                       dedupe=False)
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    cut = F.timestamp_micros(F.lit(int(cutoff.timestamp() * 1_000_000)))
    seen = activity.seen_devices(ingest.valid_launches(msgs.where(F.col("arrival_ts") < cut)))
    batch = ingest.valid_launches(topics.distinct_messages(msgs.where(F.col("arrival_ts") >= cut)))
    return activity.unseen_launches(batch, seen).select(*ingest.LAUNCH_COLUMNS)


def rolling_unique_devices(spark: SparkSession, folder: str,
                           pattern: str = topics.DEFAULT_LAUNCH_PATTERN) -> DataFrame:
    return windows.rolling_unique_devices(launches(spark, folder, pattern))


def approx_unique_devices(spark: SparkSession, folder: str,
                          pattern: str = topics.DEFAULT_LAUNCH_PATTERN) -> DataFrame:
    return windows.approx_unique_devices(launches(spark, folder, pattern))


def approx_daily_devices(spark: SparkSession, folder: str) -> DataFrame:
    return windows.approx_daily_devices(launches(spark, folder))


def window_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_report(rolling_unique_devices(spark, folder))


def dau_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return activity.devices_by_channel(launches(spark, folder))
