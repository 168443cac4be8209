"""Reports and maintenance over the stored keyed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources import stores

DEFAULT_SCAN_DATE = dt.date(2024, 5, 8)
DEFAULT_CLOSE_DATE = dt.date(2024, 5, 10)


def day_scan(spark: SparkSession, table_root: str, day=DEFAULT_SCAN_DATE) -> DataFrame:
    """One day of the stored first-launch table; only that day's folder is listed and read."""
    table = stores.first_launch_store(spark, table_root)
    return table.read(only=[day])


def compact_closed_days(spark: SparkSession, table_root: str, new_root: str,
                        close_date=DEFAULT_CLOSE_DATE) -> DataFrame:
    """Compact the first-launch table's days before ``close_date`` into
    ``new_root`` and return the closed days' rows read back from it."""
    closed = F.col("log_date") < F.lit(close_date).cast("date")
    table = stores.first_launch_store(spark, table_root)
    compacted = table.compact(closed, new_root)
    return compacted.read(closed)
