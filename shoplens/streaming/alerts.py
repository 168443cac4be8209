"""The coupon-abuse job: behaviour events -> sliding 5-minute windows per device ->
alerts -> at most one document per device and minute.

Late events must be able to create, change or remove an alert, however late, so
the job does not close windows with a watermark.  Instead each micro-batch:

1. appends its events (projected to the columns alerts need) to an event store
   partitioned by hour -- the job's state, on shared storage rather than in memory;
2. reads from the store the earlier coupon claims and clicks of its devices around its events
   (only those hours' folders, semi-joined on device and a stretch of a few minutes),
   and decides which windows alert now;
3. keeps the last alerting window of each minute that its events can affect -- an event
   lies in windows ending in the same minute or the next five -- and gathers the evidence
   of those windows alone, from the hours that they lie in, and
4. commits the new documents, plus a removal for every previously stored document
   of an affected minute that no longer alerts, as one batch of the alert table
   (latest batch wins per document).

Work per batch is proportional to the batch's events and those near them, not to the
history.  Events are never copied into their windows; only the few alerting minutes are
expanded, to look for events of the batch that affect them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from shoplens.sources.schema import struct

from shoplens.functions.calendar import MS_PER_HOUR, utc_date_of_ms
from shoplens.operators import alerts, ingest
from shoplens.sources import stores
from shoplens.sources.keyed_table import BATCH_COLUMN, KeyedTable
from shoplens.streaming import run

EVENT_STORE_SCHEMA = struct(
    "topic STRING, part_no INT, msg_offset BIGINT, mid STRING, uid STRING, evid STRING, "
    "itemid STRING, ts BIGINT, pane BIGINT, hour BIGINT")
MINUTE_MS = 60_000


def event_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, EVENT_STORE_SCHEMA, key=["topic", "part_no", "msg_offset"],
                      order=["batch"], keep="min", partition="hour")


def hour_of_pane(pane: Column, slide_ms: int) -> Column:
    """Hours from the epoch to a pane's beginning."""
    return F.floor(pane * F.lit(slide_ms) / F.lit(MS_PER_HOUR))


def batch_handler(spark: SparkSession, events_root: str, alerts_root: str,
                  min_accounts: int = alerts.DEFAULT_MIN_ACCOUNTS):
    store = event_store(spark, events_root)
    docs = stores.live_alert_store(spark, alerts_root)
    slide = alerts.SLIDE_MS
    window_minutes = alerts.WINDOW_MS // MINUTE_MS
    # An event's documents depend on no event further away than a window and a minute.
    reach = (alerts.WINDOW_MS + MINUTE_MS) // slide
    stretch = F.floor(F.col("pane") / F.lit(reach))

    def affected(found: DataFrame, minutes: DataFrame) -> DataFrame:
        """The rows of ``found`` whose document an event in ``minutes`` can change."""
        near = F.explode(F.sequence(F.col("minute") - window_minutes, F.col("minute"))).alias("event_minute")
        return minutes.join(found.select("*", near), ["mid", "event_minute"]).select(*found.columns).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        if docs.committed(batch_id):
            return
        ev = ingest.events_from_log(batch, dedupe=False).withColumn(
            "pane", F.floor(F.col("ts") / F.lit(slide))).withColumn("hour", hour_of_pane(F.col("pane"), slide))
        ev = ev.select(*[f.name for f in EVENT_STORE_SCHEMA.fields]).persist()
        held = [ev]

        def earlier(hours: set[int]) -> DataFrame:
            """The events of other batches in some hours; those of this one are at hand."""
            return store.versions(only=list(hours)).where(F.col(BATCH_COLUMN) != batch_id).drop(BATCH_COLUMN)

        try:
            store.write_batch(ev.hint("rebalance", "hour"), batch_id)  # few files an hour, and busy hours split
            # Only the hours within reach are read, however far apart they lie.
            ends = ev.select(F.explode(F.array(F.col("pane") - reach, F.col("pane") + reach)).alias("pane"))
            when = ends.select(hour_of_pane(F.col("pane"), slide), utc_date_of_ms(F.col("pane") * slide)).distinct().collect()
            hours, days = ({r[i] for r in when} for i in (0, 1))
            if not hours:
                docs.write_batch(spark.createDataFrame([], stores.LIVE_ALERT_SCHEMA), batch_id)
                return
            minutes = ev.select("mid", F.floor(F.col("ts") / F.lit(MINUTE_MS)).alias("event_minute"))
            around = ev.select("mid", stretch.alias("stretch")).distinct().select(
                "mid", F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)).alias("stretch"))
            near = earlier(hours).withColumn("stretch", stretch).join(around, ["mid", "stretch"], "left_semi").drop("stretch")
            signals = near.unionByName(ev).where(F.col("evid").isin("coupon", "clickItem"))
            ends_in = F.floor((F.col("start") * F.lit(slide) + F.lit(alerts.WINDOW_MS)) / F.lit(MINUTE_MS))
            last = alerts.last_in_minute(alerts.alert_windows(signals, min_accounts)).withColumn("minute", ends_in)
            windows = affected(last, minutes).select("mid", "start").persist()
            held.append(windows)
            # Only hours with such a window are read again.  Asking for them also stores the windows, so their
            # size is known when the events near them are looked up.
            inside = F.explode(F.array(F.col("start"), F.col("start") + alerts.WINDOW_MS // slide - 1)).alias("pane")
            busy = windows.select(inside).select(hour_of_pane(F.col("pane"), slide).alias("hour")).distinct().collect()
            found = alerts.alert_evidence(earlier({r.hour for r in busy}).unionByName(ev), windows)
            fresh = alerts.alerts_per_minute(found)
            # Documents stored before for an affected minute that no longer alerts.
            stored = (docs.read(only=list(days)).where(~F.col("removed") & F.col("doc_id").isNotNull())
                      .select("doc_id", "alert_date", "mid", F.floor(F.col("ts") / F.lit(MINUTE_MS)).alias("minute")))
            old = affected(stored, minutes).select("doc_id", *[F.col(c).alias(f"old_{c}") for c in ("mid", "alert_date")])
            changed = fresh.withColumn("removed", F.lit(False)).join(old, "doc_id", "full")
            docs.write_batch(changed.withColumns({
                "mid": F.coalesce("mid", "old_mid"), "alert_date": F.coalesce("alert_date", "old_alert_date"),
                "removed": F.coalesce("removed", F.lit(True))}), batch_id)
        finally:
            for frame in held:
                frame.unpersist()

    return handle


def start(events: DataFrame, events_root: str, alerts_root: str, checkpoint: str,
          min_accounts: int = alerts.DEFAULT_MIN_ACCOUNTS, trigger: str | None = None) -> StreamingQuery:
    handler = batch_handler(events.sparkSession, events_root, alerts_root, min_accounts)
    return run(events, handler, checkpoint, trigger)


def alert_documents(spark: SparkSession, alerts_root: str) -> DataFrame:
    """The live alert documents (removed ones left out)."""
    table = stores.live_alert_store(spark, alerts_root)
    return table.read().where(~F.col("removed")).select(*stores.ALERT_DOC_COLUMNS)
