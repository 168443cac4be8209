"""Long-running Structured Streaming jobs.

Each job reads a streaming DataFrame, processes every micro-batch with
``foreachBatch`` into keyed tables (atomic, idempotent per batch id) and records
its progress in a checkpoint, so a stop and restart neither loses nor repeats
work.  ``run`` starts a query; with ``trigger=None`` it processes what is
available and stops (backfills and tests), otherwise it runs on a processing-time
trigger (5 seconds in production).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run(stream: DataFrame, handler, checkpoint: str, trigger: str | None = None,
        name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()
