"""Jobs over behaviour events: coupon evidence, alerts and alert documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import utc_date_of_ms
from shoplens.operators import alerts, ingest, rings
from shoplens.sources.tables import read_table


def events(spark: SparkSession, folder: str, dedupe: bool = False) -> DataFrame:
    """Typed events of the event table (rows with a device and a time).  The alert
    aggregates are set-based, so message copies need no dedupe shuffle."""
    return ingest.events_from_log(read_table(spark, folder, "event_log"), dedupe=dedupe)


def coupon_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.coupon_evidence(events(spark, folder))


def coupon_alerts(spark: SparkSession, folder: str,
                  min_accounts: int = alerts.DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    return alerts.coupon_alerts(events(spark, folder), min_accounts)


def alerts_per_minute(spark: SparkSession, folder: str,
                      min_accounts: int = alerts.DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    return alerts.alerts_per_minute(alerts.coupon_alerts(events(spark, folder), min_accounts, per_minute=True))


def alert_days(spark: SparkSession, folder: str) -> DataFrame:
    """(alert_date) of every alert document, without its evidence."""
    last = alerts.last_in_minute(alerts.alert_windows(events(spark, folder)))
    return last.select(utc_date_of_ms(F.col("start") * alerts.SLIDE_MS + alerts.WINDOW_MS).alias("alert_date"))


def alert_summary(spark: SparkSession, folder: str,
                  min_accounts: int = alerts.DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    return alerts.alert_summary(alerts_per_minute(spark, folder, min_accounts))


def abuse_rings(spark: SparkSession, folder: str, min_accounts: int = alerts.DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    return rings.abuse_rings(alerts_per_minute(spark, folder, min_accounts))
