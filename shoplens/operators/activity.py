"""Device activity: first launches per day, daily and hourly active devices, new
devices and accounts, launch volume, and the seen-device set.

Every aggregate here is keyed so that a hot device (one broken client id can hold
a large share of all launches) collapses in the map-side partial aggregate before
any shuffle: per-(day, device) minimums and distinct counts are computed as
two-level group-bys rather than by gathering a device's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.operators.ingest import LAUNCH_FIELDS
from shoplens.sources.topics import COORDINATES

FIRST_LAUNCH_COLUMNS = ["mid"] + LAUNCH_FIELDS + ["log_date", "log_hour", "ts"]
HOURS = [f"{h:02d}" for h in range(24)]


def first_launch(launches: DataFrame, keep_coordinates: bool = False) -> DataFrame:
    """Each device's earliest launch of each UTC day.

    The winner is the smallest (ts, topic, part_no, msg_offset), so the result is
    independent of batching and arrival order, and copies of a message change
    nothing (the input need not be deduplicated).  ``min`` over a struct whose
    leading fields are the ordering keys is a partial aggregate: each map task
    keeps one row per (log_date, mid) before the shuffle."""
    best = F.min(F.struct("ts", *COORDINATES, *LAUNCH_FIELDS, "log_hour")).alias("_b")
    coords = [F.col(f"_b.{c}").alias(c) for c in COORDINATES] if keep_coordinates else []
    return (launches.groupBy("log_date", "mid").agg(best)
            .select(*coords, "mid", *[F.col(f"_b.{f}").alias(f) for f in LAUNCH_FIELDS],
                    "log_date", F.col("_b.log_hour").alias("log_hour"), F.col("_b.ts").alias("ts")))


def dau_total(first: DataFrame) -> DataFrame:
    """Devices with at least one launch per UTC day."""
    return first.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def dau_hourly(first: DataFrame) -> DataFrame:
    """Devices per UTC hour of their first launch of the day."""
    return first.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def hour_grid(days: DataFrame, day_col: str, hour_col: str = "log_hour") -> DataFrame:
    """Every day of ``days`` crossed with the 24 two-digit hours, generated per row
    by an expression (no join against a local table)."""
    labels = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    hour = F.explode(labels)
    return days.select(day_col).distinct().select(day_col, hour.alias(hour_col))


def dau_cumulative(hourly: DataFrame) -> DataFrame:
    """24 rows per day with a first launch: running devices through the hours.
    The running sum is a window partitioned by day (24 rows per partition)."""
    grid = hour_grid(hourly, "log_date")
    filled = grid.join(hourly, ["log_date", "log_hour"], "left")
    running = Window.partitionBy("log_date").orderBy("log_hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "log_date", "log_hour",
        F.sum(F.coalesce(F.col("dau"), F.lit(0))).over(running).cast("bigint").alias("cum_dau"))


def first_days(launches: DataFrame, key: str) -> DataFrame:
    """Smallest log_date per non-null ``key`` (partial min before the shuffle)."""
    return (launches.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min("log_date").alias("log_date")))


def new_devices(launches: DataFrame) -> DataFrame:
    """Devices whose first-ever launch day is each day."""
    return (first_days(launches, "mid").groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("new_devices")))


def new_accounts(launches: DataFrame) -> DataFrame:
    """Accounts whose first-ever launch day (on any device) is each day."""
    return (first_days(launches, "uid").groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("new_accounts")))


def device_days(launches: DataFrame, keys: tuple[str, ...] = ("log_date",)) -> DataFrame:
    """(keys..., mid, launches): distinct launch messages per device and period.

    One partial aggregate per (period, device) serves launch volume, active devices
    (a device launching on a day is active that day) and first days, so a report
    needing all three decodes the launches once and reuses this exchange."""
    return launches.groupBy(*keys, "mid").agg(F.count_distinct(*COORDINATES).alias("launches"))


def activity_from_device_days(per_device: DataFrame, keys: tuple[str, ...] = ("log_date",)) -> DataFrame:
    return per_device.groupBy(*keys).agg(
        F.sum("launches").cast("bigint").alias("launches"), F.count(F.lit(1)).alias("devices"))


def new_devices_from_device_days(per_device: DataFrame) -> DataFrame:
    firsts = per_device.groupBy("mid").agg(F.min("log_date").alias("log_date"))
    return firsts.groupBy("log_date").agg(F.count(F.lit(1)).alias("new_devices"))


def _activity(launches: DataFrame, keys: list[str]) -> DataFrame:
    # Messages are counted once per coordinate and devices once per key; both are
    # two-level aggregates (per device first, then per period), so no single task
    # ever holds one device's launches.
    return activity_from_device_days(device_days(launches, tuple(keys)), tuple(keys))


def launch_activity(launches: DataFrame) -> DataFrame:
    """Launch messages and distinct devices per UTC day."""
    return _activity(launches, ["log_date"])


def launch_activity_hourly(launches: DataFrame) -> DataFrame:
    """Launch messages and distinct devices per UTC day and hour."""
    return _activity(launches, ["log_date", "log_hour"])


def seen_devices(launches: DataFrame) -> DataFrame:
    """Distinct (log_date, mid) of the launches."""
    return launches.select("log_date", "mid").distinct()


def unseen_launches(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches of a batch whose (event day, device) is not in the seen set.
    A left-anti join; the seen set grows with the data, so the planner chooses the
    strategy (broadcast only when its measured size is small)."""
    return batch.join(seen, on=["log_date", "mid"], how="left_anti")


def devices_by_channel(launches: DataFrame) -> DataFrame:
    """Active devices and launches per (log_date, ch, vs): a device counts once per
    day, channel and app version it launched with.  Two-level aggregate: per
    device first, so a hot device is one row before the second shuffle."""
    per_device = launches.groupBy("log_date", "ch", "vs", "mid").agg(
        F.count_distinct(*COORDINATES).alias("_n"))
    return per_device.groupBy("log_date", "ch", "vs").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("_n").cast("bigint").alias("launches"))
