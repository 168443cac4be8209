"""Visits against a plain pass over each device's events, for different batches, replays and late events."""

from __future__ import annotations

import os
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shoplens.sources.tables import EVENT_LOG, read_table
from shoplens.streaming import visits

GAP = 30 * 60_000


def plain_visits(rows: list) -> list:
    """Every device's events in order, cut where the next one is over GAP later."""
    once = {(r.topic, r.part_no, r.msg_offset): r for r in rows if r.mid is not None and r.ts is not None}
    found = []
    for mid, own in groupby(sorted(once.values(), key=lambda r: (r.mid, r.ts, r.topic, r.part_no, r.msg_offset)), key=lambda r: r.mid):
        visit: list = []
        for r in [*own, None]:
            if visit and (r is None or r.ts - visit[-1].ts > GAP):
                items = {v.itemid for v in visit if v.evid == "clickItem"} - {None}
                found.append((mid, visit[0].ts, visit[-1].ts, len(visit), len(items), visit[0].pgid, visit[-1].pgid))
                visit = []
            visit.append(r)
    return sorted(found, key=repr)


def run_batches(spark, folder, batches: list) -> list:
    roots = [str(folder / name) for name in ("visits", "messages")]
    for i, batch in enumerate(batches):
        visits.batch_handler(spark, *roots)(batch, i)
        if i % 2:
            visits.batch_handler(spark, *roots)(batch, i)  # delivered again after a restart
    return sorted(map(tuple, visits.stored_visits(spark, roots[0]).collect()), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_all_events_in_batches_of_any_order(spark, data_root, tmp_path, folder_name):
    log = read_table(spark, os.path.join(data_root, folder_name), "event_log")
    part = F.abs(F.hash("msg_offset", "arrival_ts")) % 2
    found = run_batches(spark, tmp_path, [log.where(part == i) for i in range(2)])
    assert found == plain_visits(log.collect()) and len(found) > 100


def made_events(rng: random.Random) -> list[tuple]:
    """Made-up events at the gap's edges, over midnight, long before 1970 and at the ends of time."""
    midnight = 1_715_040_000_000
    times = [midnight - 5, midnight + GAP - 5, midnight + 2 * GAP - 4, midnight + 5 * GAP, -1, -GAP - 1, -2 * GAP - 2, 2**63 - 1, -2**63, None]
    return [("SHOP_EVENT", i % 2, i, None, "event", rng.choice(["a", "a ", "", None]), *[None] * 4, rng.choice(["clickItem", "view", None]),
             rng.choice(["home", None]), None, rng.choice(["1", "2", None]), rng.choice(times)) for i in range(120)]


@pytest.mark.parametrize("seed", [1, 2])
def test_edges_copies_and_unfinished_batches(spark, tmp_path, seed):
    rng = random.Random(seed)
    events = made_events(rng)
    log = spark.createDataFrame(events, EVENT_LOG)
    again = [*events, *rng.sample(events, 40)]
    rng.shuffle(again)
    batches = [spark.createDataFrame(again[i::4], EVENT_LOG) for i in range(4)]
    # The first batch stored its messages, then stopped before its visits.
    first = batches[0].where("mid IS NOT NULL AND ts IS NOT NULL").withColumn("hour", F.floor(F.col("ts") / F.lit(3_600_000)))
    visits.message_table(spark, str(tmp_path / "messages")).write_batch(first.dropDuplicates(["topic", "part_no", "msg_offset"]), 0)
    empty = log.where("false")
    assert run_batches(spark, tmp_path, [*batches, empty]) == plain_visits(log.collect())


def test_job_takes_only_the_columns_that_it_needs(spark, tmp_path, monkeypatch):
    """Each pass over a batch decodes every column that the stream has."""
    monkeypatch.setattr(visits, "run", lambda stream, *_: stream.columns)
    stream = spark.readStream.schema(EVENT_LOG).parquet(str(tmp_path))
    found = visits.start(stream, str(tmp_path / "visits"), str(tmp_path / "messages"), str(tmp_path / "progress"))
    assert sorted(found) == ["evid", "itemid", "mid", "msg_offset", "part_no", "pgid", "topic", "ts"]


def test_a_batch_is_read_from_its_source_once(spark, tmp_path):
    """Made-up events with nulls and copies."""
    events = made_events(random.Random(3))
    rows, read = [*events, *events[:20]], spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), EVENT_LOG)
    assert run_batches(spark, tmp_path, [batch]) == plain_visits(spark.createDataFrame(events, EVENT_LOG).collect())
    assert read.value == len(rows)
