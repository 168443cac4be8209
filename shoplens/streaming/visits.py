"""The visit job: behaviour events -> visits per device, kept in a stored table.

Visits are stored in parts that end with the hour, so a batch reads and replaces only the parts
of the devices and hours that its events touch, however late they are.  A report joins the parts
again: neither an hour nor midnight ends a visit.

The ids of all messages are stored by hour too.  A message that is delivered again, in the same
batch or a later one, has the same time and so the same hour, and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from shoplens.operators import visits
from shoplens.sources.keyed_table import BATCH_COLUMN, KeyedTable
from shoplens.sources.schema import struct
from shoplens.sources.topics import COORDINATES
from shoplens.streaming import run

EVENT_COLUMNS = [*COORDINATES, "mid", "ts", "evid", "itemid", "pgid"]
EVENT = struct("ts BIGINT, topic STRING, part_no INT, msg_offset BIGINT, page STRING")
PART = StructType().add("first", EVENT).add("last", EVENT).add("events", LongType()).add("items", ArrayType(StringType()))
VISIT_SCHEMA = StructType().add("mid", StringType()).add("parts", ArrayType(PART)).add("hour", LongType())
MESSAGE_SCHEMA = struct("topic STRING, part_no INT, msg_offset BIGINT, hour BIGINT")


def visit_table(spark: SparkSession, root: str) -> KeyedTable:
    """One row per device and hour: the parts of its visits, at most one for each gap's length."""
    return KeyedTable(spark, root, VISIT_SCHEMA, key=["mid", "hour"], order=[BATCH_COLUMN], keep="max", partition="hour")


def message_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, MESSAGE_SCHEMA, key=COORDINATES, order=[BATCH_COLUMN], partition="hour")


def batch_handler(spark: SparkSession, visits_root: str, messages_root: str, gap_ms: int = visits.GAP_MS):
    table, messages = visit_table(spark, visits_root), message_table(spark, messages_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        # Kept, as both the hours and the rows are asked for, so that the source is read once.
        events = batch.where("mid IS NOT NULL AND ts IS NOT NULL").select(
            *EVENT_COLUMNS, visits.hour_of(F.col("ts")).alias("hour")).persist()
        held = [events]
        try:
            hours = [r.hour for r in events.select("hour").distinct().collect()]
            # A batch that failed after its messages were stored runs again: its own don't count as known.
            known = messages.versions(only=hours).where(F.col(BATCH_COLUMN) < batch_id)
            # Copies are dropped and known messages looked up where one shuffle has put them.
            fresh = events.repartition(*COORDINATES).dropDuplicates(COORDINATES).join(known, COORDINATES, "left_anti").persist()
            held.append(fresh)
            messages.write_batch(fresh.hint("rebalance", "hour"), batch_id)
            touched = fresh.select("mid", "hour").distinct()
            stored = table.read(only=hours).join(touched, ["mid", "hour"], "left_semi").select("mid", "hour", F.inline("parts"))
            parts = visits.merged(visits.minute_parts(fresh).unionByName(stored), ["mid", "hour"], gap_ms)
            rows = parts.groupBy("mid", "hour").agg(F.collect_list(F.struct(*PART.names)).alias("parts"))
            table.write_batch(rows.hint("rebalance", "hour"), batch_id)  # few files an hour, and busy hours split
        finally:
            for frame in held:
                frame.unpersist()

    return handle


def start(events: DataFrame, visits_root: str, messages_root: str, checkpoint: str,
          gap_ms: int = visits.GAP_MS, trigger: str | None = None) -> StreamingQuery:
    handler = batch_handler(events.sparkSession, visits_root, messages_root, gap_ms)
    return run(events.select(*EVENT_COLUMNS), handler, checkpoint, trigger)  # a batch reads all columns it is given, each time


def stored_visits(spark: SparkSession, visits_root: str, gap_ms: int = visits.GAP_MS) -> DataFrame:
    """All visits so far; ``gap_ms`` must be that of the job."""
    return visits.visits(visit_table(spark, visits_root).read().select("mid", F.inline("parts")), gap_ms)
