"""Test-and-set deduplication: pass on the first launch to arrive per device and
day, dropping launches for days that began more than ``lateness`` before the
greatest event time seen among earlier arrivals.

Arrival order is (arrival_ts, topic, part_no, msg_offset).  Within a micro-batch
the "greatest event time among earlier arrivals" is a prefix maximum computed per
one-second arrival bucket, with bucket offsets from a running maximum over the
batch's buckets and the maximum carried from earlier batches, so no task sorts a
whole batch.  The first arrival per key is resolved on read of the keyed table.

The only state carried between batches is that maximum (one row per batch).  The
lateness rule guarantees no launch is accepted for a day older than the bound, so
nothing per device is ever kept for old days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from shoplens.sources.schema import struct
from pyspark.sql.window import Window

from shoplens.functions.calendar import MS_PER_DAY
from shoplens.operators import ingest
from shoplens.sources import stores, topics
from shoplens.sources.keyed_table import KeyedTable
from shoplens.streaming import run

ARRIVAL_SCHEMA = struct(
    "arrival_ts TIMESTAMP, topic STRING, part_no INT, msg_offset BIGINT, mid STRING, uid STRING, "
    "appid STRING, area STRING, os STRING, ch STRING, type STRING, vs STRING, log_hour STRING, "
    "ts BIGINT, log_date DATE")
PROGRESS_SCHEMA = struct("k INT, max_ts BIGINT")
ARRIVAL_ORDER = ["arrival_ts", "topic", "part_no", "msg_offset"]
DEFAULT_LATENESS_MS = 2 * MS_PER_DAY


def arrival_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ARRIVAL_SCHEMA, key=["log_date", "mid"], order=ARRIVAL_ORDER,
                      keep="min", partition="log_date", columns=stores.FIRST_LAUNCH_COLUMNS)


def progress_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, PROGRESS_SCHEMA, key=["k"], order=["batch"], keep="max")


def with_earlier_max(launches: DataFrame, carried_max) -> DataFrame:
    """``launches`` with ``earlier_max``: the greatest event time among those that arrived strictly
    before, in these rows or, as ``carried_max``, in earlier batches; null for the first of all."""
    bucket = F.floor(F.unix_micros("arrival_ts") / F.lit(1_000_000))
    df = launches.withColumn("_bucket", bucket)
    per_bucket = df.groupBy("_bucket").agg(F.max("ts").alias("_bmax"))
    before = per_bucket.select("_bucket", F.max("_bmax").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_buckets"))
    within = F.max("ts").over(Window.partitionBy("_bucket").orderBy(*ARRIVAL_ORDER)
                              .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.greatest(F.lit(carried_max).cast("bigint"), F.col("_prior_buckets"), F.col("_within"))
    return df.join(before, "_bucket").withColumn("_within", within).withColumn("earlier_max", prior).drop(
        "_bucket", "_prior_buckets", "_within")


def not_too_late(launches: DataFrame, carried_max, lateness_ms: int) -> DataFrame:
    """Launches whose day began no more than ``lateness_ms`` before the greatest
    event time among launches that arrived strictly before them."""
    day_start = F.floor(F.col("ts") / F.lit(MS_PER_DAY)) * F.lit(MS_PER_DAY)
    prior = F.col("earlier_max")
    return with_earlier_max(launches, carried_max).where(
        prior.isNull() | (day_start >= prior - F.lit(lateness_ms))).drop("earlier_max")


def carried_max(progress: KeyedTable, batch_id: int) -> int | None:
    """The greatest event time of all batches before ``batch_id``.  Each carries the greatest so
    far, so the one before says it all."""
    before = max((i for i in progress.batch_ids() if i < batch_id), default=-1)
    return progress.versions().where(F.col("batch") == before).agg(F.max("max_ts")).first()[0]


def batch_handler(spark: SparkSession, table_root: str, progress_root: str,
                  pattern: str = topics.DEFAULT_LAUNCH_PATTERN, lateness_ms: int = DEFAULT_LATENESS_MS):
    table = arrival_store(spark, table_root)
    progress = progress_store(spark, progress_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        earlier = carried_max(progress, batch_id)
        msgs = topics.distinct_messages(batch.where(topics.topic_pattern_filter(pattern)))
        valid = ingest.classify_launches(msgs).where(F.col("reason").isNull()).persist()
        try:
            kept = not_too_late(valid, earlier, lateness_ms)
            best = F.min_by(F.struct(*[f.name for f in ARRIVAL_SCHEMA.fields if f.name not in ("log_date", "mid")]),
                            F.struct(*ARRIVAL_ORDER)).alias("_f")
            first = kept.groupBy("log_date", "mid").agg(best).select("log_date", "mid", "_f.*")
            batch_max = valid.agg(F.max("ts")).first()[0]
            seen = [x for x in (earlier, batch_max) if x is not None]
            carried = max(seen) if seen else None
            progress.write_batch(spark.createDataFrame([(0, carried)], PROGRESS_SCHEMA), batch_id)
            table.write_batch(first, batch_id)
        finally:
            valid.unpersist()

    return handle


def start(messages: DataFrame, table_root: str, progress_root: str, checkpoint: str,
          pattern: str = topics.DEFAULT_LAUNCH_PATTERN, lateness_ms: int = DEFAULT_LATENESS_MS,
          trigger: str | None = None) -> StreamingQuery:
    handler = batch_handler(messages.sparkSession, table_root, progress_root, pattern, lateness_ms)
    return run(messages, handler, checkpoint, trigger)


def first_arrivals(spark: SparkSession, table_root: str) -> DataFrame:
    return arrival_store(spark, table_root).read()
