"""Streaming handlers driven batch by batch: late data, replays and batch splits.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
import time

from pyspark.sql import functions as F

from shoplens.operators import activity, ingest
from shoplens.sources.keyed_table import KeyedTable
from shoplens.sources.tables import EVENT_LOG, LAUNCH_MSGS
from shoplens.streaming import alerts as alert_job
from shoplens.streaming import dau as dau_job
from shoplens.streaming import first_arrival as arrival_job

T = dt.datetime(2021, 5, 30, tzinfo=dt.timezone.utc)
BASE_MS = int(dt.datetime(2021, 5, 30, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _event(offset, mid, uid, evid, at_ms):
    return ("SHOP_EVENT", 0, offset, T, "event", mid, uid, "ios", "shop", "a", evid, "p", "n", "i1", at_ms)


def test_late_click_removes_and_late_claim_creates_alerts(spark):
    root = tempfile.mkdtemp(prefix="alerts-")
    handle = alert_job.batch_handler(spark, os.path.join(root, "e"), os.path.join(root, "a"), min_accounts=3)

    def docs():
        return {r.doc_id for r in alert_job.alert_documents(spark, os.path.join(root, "a")).collect()}

    claims = [_event(i, "d1", f"u{i}", "coupon", BASE_MS + i) for i in range(3)]
    handle(spark.createDataFrame(claims, EVENT_LOG), 0)
    first = docs()
    assert len(first) == 6 and all(d.startswith("d12021-05-30 10:0") for d in first)
    # A click that happened at the same time arrives later: every window holding it
    # stops alerting, so the six documents go away.
    handle(spark.createDataFrame([_event(10, "d1", "u1", "clickItem", BASE_MS + 2)], EVENT_LOG), 1)
    assert docs() == set()
    # Three late claims an hour later, on another device, create new documents.
    later = [_event(20 + i, "d2", f"u{i}", "coupon", BASE_MS + 3_600_000 + i) for i in range(3)]
    handle(spark.createDataFrame(later, EVENT_LOG), 2)
    assert len(docs()) == 6
    # Replaying an already committed batch changes nothing.
    handle(spark.createDataFrame(claims, EVENT_LOG), 0)
    assert len(docs()) == 6


def _launch(offset, mid, ts_ms, arrival):
    return ("SHOP_STARTUP", offset % 3, offset, arrival, json.dumps({"mid": mid, "ts": ts_ms}))


def test_first_launch_table_ignores_batch_split_and_order(spark):
    rng = random.Random(7)
    rows = [_launch(i, f"m{rng.randrange(6)}", BASE_MS + rng.randrange(-90_000_000, 90_000_000), T)
            for i in range(120)]
    msgs = spark.createDataFrame(rows, LAUNCH_MSGS)
    want = sorted(tuple(r) for r in activity.first_launch(ingest.valid_launches(msgs)).collect())
    for trial in range(2):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        cut = sorted(rng.sample(range(1, len(rows)), 3))
        parts = [shuffled[a:b] for a, b in zip([0] + cut, cut + [len(rows)])]
        root = tempfile.mkdtemp(prefix=f"split-{trial}-")
        handle = dau_job.batch_handler(spark, os.path.join(root, "t"), os.path.join(root, "r"))
        for batch_id, part in enumerate(parts):
            handle(spark.createDataFrame(part, LAUNCH_MSGS), batch_id)
        handle(spark.createDataFrame(parts[0], LAUNCH_MSGS), 0)
        got = sorted(tuple(r) for r in dau_job.first_launch_table(spark, os.path.join(root, "t")).collect())
        assert got == want


def test_first_arrival_drops_launches_for_days_too_old(spark):
    day = 86_400_000
    arrive = [T + dt.timedelta(seconds=s) for s in range(5)]
    batch0 = [_launch(0, "m1", BASE_MS + 3 * day, arrive[0]),       # pushes the maximum to day 3
              _launch(1, "m2", BASE_MS, arrive[1])]                 # its day began 3 days earlier: dropped
    batch1 = [_launch(2, "m3", BASE_MS + 2 * day, arrive[2]),       # two days back: kept
              _launch(3, "m1", BASE_MS + 3 * day - 1000, arrive[3]),  # earlier ts, but arrives later
              _launch(4, "m4", BASE_MS - day, arrive[4])]           # dropped (state of the prior batch)
    root = tempfile.mkdtemp(prefix="arrival-")
    handle = arrival_job.batch_handler(spark, os.path.join(root, "t"), os.path.join(root, "p"))
    handle(spark.createDataFrame(batch0, LAUNCH_MSGS), 0)
    handle(spark.createDataFrame(batch1, LAUNCH_MSGS), 1)
    got = {r.mid: r.ts for r in arrival_job.first_arrivals(spark, os.path.join(root, "t")).collect()}
    assert got == {"m1": BASE_MS + 3 * day, "m3": BASE_MS + 2 * day}


def test_events_of_many_devices_are_not_copied_into_their_windows(spark):
    """A batch of views alone raises no alert, so it costs little more than storing it."""
    root = tempfile.mkdtemp(prefix="views-")
    handle = alert_job.batch_handler(spark, os.path.join(root, "e"), os.path.join(root, "a"))
    views = spark.range(600_000).select(
        F.lit("SHOP_EVENT").alias("topic"), F.lit(0).alias("part_no"), F.col("id").alias("msg_offset"), F.lit("event").alias("type"),
        F.concat(F.lit("d"), "id").alias("mid"), F.lit("u").alias("uid"), *[F.lit(None).cast("string").alias(c) for c in ("os", "appid", "area")],
        F.lit("view").alias("evid"), *[F.lit(None).cast("string").alias(c) for c in ("pgid", "npgid", "itemid")],
        (F.lit(1_715_000_400_000) + F.col("id") % 3_000_000).alias("ts"))
    began = time.monotonic()
    handle(views, 0)
    assert time.monotonic() - began < 45
    assert alert_job.alert_documents(spark, os.path.join(root, "a")).count() == 0


def test_evidence_is_read_from_the_hours_of_alerts_alone(spark, tmp_path, monkeypatch):
    """Two accounts claim in each of four hours, and a third in one of them; rows without an account, an
    action or a device and copies change nothing."""
    hour = 3_600_000
    rows = [_event(10 * h + i, "d1", f"u{i}", "coupon", BASE_MS + h * hour + i) for h in range(4) for i in range(2)]
    rows += [_event(50, "d1", "u3", "coupon", BASE_MS + hour + 5), _event(51, "d1", None, "coupon", BASE_MS + 6),
             _event(52, "d1", "u4", None, BASE_MS + 7), _event(53, None, "u5", "coupon", BASE_MS + 8)]
    asked, versions = [], KeyedTable.versions

    def watched(table, only=None):
        if table.partition == "hour":
            asked.append(set(only))
        return versions(table, only)

    monkeypatch.setattr(KeyedTable, "versions", watched)
    handle = alert_job.batch_handler(spark, str(tmp_path / "e"), str(tmp_path / "a"), min_accounts=3)
    handle(spark.createDataFrame(rows + rows[:3], EVENT_LOG), 0)
    first = BASE_MS // hour
    assert asked == [{first - 1, first, first + 1, first + 2, first + 3}, {first, first + 1}]
    docs = alert_job.alert_documents(spark, str(tmp_path / "a")).collect()
    assert len(docs) == 6 and {tuple(d.uids) for d in docs} == {("u0", "u1", "u3")}
