"""Visits: a device's events with no pause over a gap between them.

Parts of visits can be merged in any order.  A part has its ``first`` and ``last`` event, the
number of ``events`` and the ``items`` clicked in it.  Events of one minute always belong
together, so they are one part before anything is shuffled or sorted: what a window sorts
is bounded by the calendar, however busy a device is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions.calendar import MS_PER_HOUR
from shoplens.sources.topics import COORDINATES

GAP_MS = 30 * 60_000
MINUTE_MS = 60_000


def hour_of(ts: Column) -> Column:
    return F.floor(ts / F.lit(MS_PER_HOUR))


def minute_parts(events: DataFrame) -> DataFrame:
    """(mid, hour, first, last, events, items): one part per device and minute of distinct events."""
    event = F.struct("ts", *COORDINATES, F.col("pgid").alias("page"))
    return events.groupBy("mid", hour_of(F.col("ts")).alias("hour"), F.floor(F.col("ts") / F.lit(MINUTE_MS)).alias("minute")).agg(
        F.min(event).alias("first"), F.max(event).alias("last"), F.count("*").alias("events"),
        F.collect_set(F.when(F.col("evid") == "clickItem", F.col("itemid"))).alias("items")).drop("minute")


def numbered(parts: DataFrame, by: list[str], gap_ms: int) -> DataFrame:
    """``parts`` with the number of the visit that each belongs to, among those equal in ``by``."""
    if gap_ms < MINUTE_MS:
        raise ValueError(f"a gap must be at least {MINUTE_MS} ms")
    in_order = Window.partitionBy(*by).orderBy("first", "last")
    reached = F.max("last.ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Times so far apart that their difference overflows are a pause as well.
    pause = F.coalesce(F.try_subtract(F.col("first.ts"), reached) > gap_ms, F.lit(True))
    return parts.withColumn("opens", pause.cast("int")).withColumn(
        "visit", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("opens")


def merged(parts: DataFrame, by: list[str], gap_ms: int = GAP_MS) -> DataFrame:
    """Parts of the same visit, among those equal in ``by``, made one."""
    return numbered(parts, by, gap_ms).groupBy(*by, "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("visit")


def visits(parts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per visit, from parts of any length.  Items are counted row by row, not gathered."""
    marked = numbered(parts, ["mid"], gap_ms)
    whole = marked.groupBy("mid", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
    clicked = marked.select("mid", "visit", F.explode("items").alias("item")).groupBy("mid", "visit").agg(
        F.count_distinct("item").alias("items"))
    return whole.join(clicked, ["mid", "visit"], "left").select(
        "mid", F.col("first.ts").alias("visit_start"), F.col("last.ts").alias("visit_end"), "events",
        F.coalesce("items", F.lit(0)).alias("items"), F.col("first.page").alias("entry_page"), F.col("last.page").alias("exit_page"))
