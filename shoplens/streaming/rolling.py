"""Rolling unique devices as a live event-time stream: each window is reported once, when it closes.

The watermark trails the greatest event time among earlier arrivals by 2 seconds, and a window is
open until the watermark reaches its end.  A launch counts in those of its windows that are open
when it arrives.  Arrival order decides this, not the split into batches.

Launches are kept as one sketch of devices for each slide-sized pane, so what is stored and merged
depends on time, not on the number of launches.  Late launches have sketches of their own, with
the first window that may still count them.  A batch reads the panes of the windows that it closes
and commits these windows as one batch of a table, so a restart or replay reports none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.calendar import MS_PER_HOUR
from shoplens.operators import ingest, windows
from shoplens.sources import topics
from shoplens.sources.keyed_table import KeyedTable
from shoplens.sources.schema import struct
from shoplens.streaming import run
from shoplens.streaming.first_arrival import PROGRESS_SCHEMA, carried_max, progress_store, with_earlier_max

DELAY_MS = 2_000
# Window ends and panes are counted in slides from the epoch; ``since`` is null for launches in time.
PANE_SCHEMA = struct("pane BIGINT, since BIGINT, sk BINARY, hour BIGINT")
WINDOW_SCHEMA = struct("window_start BIGINT, window_end BIGINT, cnt BIGINT")


def pane_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, PANE_SCHEMA, key=["pane", "since"], order=["batch"], partition="hour")


def window_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, WINDOW_SCHEMA, key=["window_start"], order=["batch"])


def pane_sketches(launches: DataFrame, earlier: int | None, n: int, slide_ms: int, lg_k: int) -> DataFrame:
    """Sketches of the devices of ``launches`` by pane and, if late, first open window end."""
    pane = F.floor(F.col("ts") / F.lit(slide_ms))
    still_open = F.floor((F.col("earlier_max") - DELAY_MS) / F.lit(slide_ms)) + 1
    rows = with_earlier_max(launches, earlier).select("mid", pane.alias("pane"), F.when(still_open > pane + 1, still_open).alias("since"))
    return rows.where("since IS NULL OR since <= pane + {}".format(n)).groupBy("pane", "since").agg(
        F.hll_sketch_agg("mid", lg_k).alias("sk")).withColumn("hour", F.floor(F.col("pane") * slide_ms / F.lit(MS_PER_HOUR)))


def closed_windows(panes: DataFrame, after: int | None, until: int, n: int, slide_ms: int) -> DataFrame:
    """Windows that end after ``after`` and by ``until``, with their estimated number of devices."""
    def union(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.hll_union_agg("sk", True).alias("sk"))

    in_time = windows.window_sketches(union(panes.where("since IS NULL"), "pane"), n).select((F.col("s") + n).alias("end"), "sk")
    late = union(panes.where("since IS NOT NULL").select(F.explode(F.sequence("since", F.col("pane") + n)).alias("end"), "sk"), "end")
    both = in_time.join(late.withColumnRenamed("sk", "late"), "end", "full_outer").where(F.col("end") <= until)
    both = both if after is None else both.where(F.col("end") > after)
    return both.select(((F.col("end") - n) * slide_ms).alias("window_start"), (F.col("end") * slide_ms).alias("window_end"),
                       F.hll_sketch_estimate(windows.merged(F.col("sk"), F.col("late"))).alias("cnt"))


def batch_handler(spark: SparkSession, windows_root: str, panes_root: str, progress_root: str,
                  pattern: str = topics.DEFAULT_LAUNCH_PATTERN, size_ms: int = windows.SIZE_MS,
                  slide_ms: int = windows.SLIDE_MS, lg_k: int = windows.DEFAULT_LG_K):
    closed, store, progress = window_store(spark, windows_root), pane_store(spark, panes_root), progress_store(spark, progress_root)
    n = size_ms // slide_ms

    def handle(batch: DataFrame, batch_id: int) -> None:
        if closed.committed(batch_id):
            return
        earlier = carried_max(progress, batch_id)
        messages = topics.distinct_messages(batch.where(topics.topic_pattern_filter(pattern)))
        valid = ingest.classify_launches(messages).where(F.col("reason").isNull()).persist()
        try:
            latest = max((x for x in (earlier, valid.agg(F.max("ts")).first()[0]) if x is not None), default=None)
            store.write_batch(pane_sketches(valid, earlier, n, slide_ms, lg_k), batch_id)
            if latest is None:
                found = spark.createDataFrame([], WINDOW_SCHEMA)
            else:
                after = None if earlier is None else (earlier - DELAY_MS) // slide_ms
                until = (latest - DELAY_MS) // slide_ms
                panes = store.versions().where(F.col("hour") <= until * slide_ms // MS_PER_HOUR)
                if after is not None:
                    panes = panes.where(F.col("hour") >= (after + 1 - n) * slide_ms // MS_PER_HOUR)
                found = closed_windows(panes, after, until, n, slide_ms)
            progress.write_batch(spark.createDataFrame([(0, latest)], PROGRESS_SCHEMA), batch_id)
            closed.write_batch(found, batch_id)
        finally:
            valid.unpersist()

    return handle


def start(messages: DataFrame, windows_root: str, panes_root: str, progress_root: str, checkpoint: str,
          pattern: str = topics.DEFAULT_LAUNCH_PATTERN, trigger: str | None = None) -> StreamingQuery:
    return run(messages, batch_handler(messages.sparkSession, windows_root, panes_root, progress_root, pattern), checkpoint, trigger)


def report(spark: SparkSession, windows_root: str) -> DataFrame:
    """Each closed window with its count and the line that reports it."""
    return windows.with_report_line(window_store(spark, windows_root).versions().drop("batch"))
