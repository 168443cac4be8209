"""The daily-active-devices job: launch topics -> decode -> first launch per
(device, day) -> keyed first-launch table.

Each micro-batch is reduced to its own earliest launch per key and committed as a
batch of the first-launch table, which keeps the earliest version of a key on
read.  No launch is ever too late: an earlier launch arriving days later simply
wins the key, moving the device's hour with it.  The job keeps no state beyond
its checkpointed offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import activity, ingest
from shoplens.sources import stores, topics
from shoplens.streaming import run


def batch_handler(spark: SparkSession, table_root: str, rejects_root: str,
                  pattern: str = topics.DEFAULT_LAUNCH_PATTERN):
    table = stores.first_launch_store(spark, table_root)
    rejects = stores.launch_reject_store(spark, rejects_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id) and rejects.committed(batch_id):
            return
        msgs = batch.where(topics.topic_pattern_filter(pattern))
        classified = ingest.classify_launches(msgs).persist()
        try:
            rejects.write_batch(classified.where(F.col("reason").isNotNull())
                                .select(*topics.COORDINATES, "payload", "reason")
                                .dropDuplicates(topics.COORDINATES), batch_id)
            valid = classified.where(F.col("reason").isNull())
            table.write_batch(activity.first_launch(valid, keep_coordinates=True), batch_id)
        finally:
            classified.unpersist()

    return handle


def start(messages: DataFrame, table_root: str, rejects_root: str, checkpoint: str,
          pattern: str = topics.DEFAULT_LAUNCH_PATTERN, trigger: str | None = None) -> StreamingQuery:
    """Start the job over a streaming DataFrame of launch messages."""
    handler = batch_handler(messages.sparkSession, table_root, rejects_root, pattern)
    return run(messages.where(topics.topic_pattern_filter(pattern)), handler, checkpoint, trigger)


def first_launch_table(spark: SparkSession, table_root: str) -> DataFrame:
    return stores.first_launch_store(spark, table_root).read()
