"""Feed health and database snapshots against their reference SQL, and on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cdc, feeds
from shoplens.plans import audits
from shoplens.sources.tables import CHANGE_LOG, EVENT_LOG, LAUNCH_MSGS, read_table
from tests.compare import duck_rows, spark_rows
from tests.conftest import duck

NOON = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)
NOON_MS = int(NOON.timestamp()) * 1000


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(audits.feed_health, audits.FEED_HEALTH_SQL), (audits.shop_snapshot, audits.SHOP_SNAPSHOT_SQL)])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    found = job(spark, folder)
    got = spark_rows(found, found.columns)
    assert got and got == duck_rows(duck(folder), sql, found.columns)


def test_copies_quiet_hours_and_late_messages(spark):
    def message(offset: int, after: dt.timedelta, ts: int | None) -> tuple:
        return ("SHOP_EVENT", 0, offset, NOON + after, *["x"] * 10, ts)

    second, hour = dt.timedelta(seconds=1), dt.timedelta(hours=1)
    events = spark.createDataFrame([
        message(1, 2 * second, NOON_MS),  # just in time
        message(2, 2 * second + dt.timedelta(microseconds=1), NOON_MS),
        message(3, second, None), message(3, 3 * hour, None),  # sent again three hours later
        message(4, second, 2**63 - 1), message(5, second, -2**63)], EVENT_LOG)  # times beyond any calendar
    images = spark.createDataFrame([], "binlog_file string, binlog_pos bigint, exec_ts timestamp, event_type string, row_index int, image map<string,string>")
    found = feeds.feed_health(spark.createDataFrame([], LAUNCH_MSGS), events, images).orderBy("arrival_hour").collect()
    assert [r.feed for r in found] == ["event"] * 4
    assert [tuple(r)[2:] for r in found] == [(5, 5, 1, 2), (0, 0, 0, 0), (0, 0, 0, 0), (1, 0, 0, 0)]


def test_snapshot_of_a_past_moment_equals_replaying_the_log(spark, sf001):
    log = read_table(spark, sf001, "change_log")
    middle = log.agg(F.timestamp_seconds(F.percentile_approx(F.unix_timestamp("exec_ts"), 0.5)).alias("t")).first().t
    want: dict = {}
    for e in log.orderBy("binlog_file", "binlog_pos").collect():
        if e.entry_type == "ROWDATA" and e.database_name == "shop" and e.exec_ts <= middle:
            for image in e.after_rows:
                row_id = image.get("user_id" if e.table_name == "user_info" else "id")
                want.pop((e.table_name, row_id), None)
                if row_id and e.event_type != "DELETE":
                    want[e.table_name, row_id] = (image, e.exec_ts)
    found = {(r.table_name, r.row_id): (r.image, r.changed_at) for r in cdc.database_snapshot(log, middle).collect()}
    assert found == want and len(found) < audits.shop_snapshot(spark, sf001).count()


def test_a_row_inserted_again_is_back(spark):
    def entry(pos: int, kind: str, image: dict) -> tuple:
        return ("log.1", pos, NOON + dt.timedelta(minutes=pos), "shop", "order_info", "ROWDATA", kind, [image])

    log = spark.createDataFrame([
        entry(3, "INSERT", {"id": "1", "note": None}), entry(1, "INSERT", {"id": "1", "status": "new"}), entry(2, "DELETE", {"id": "1"}),
        entry(4, "UPDATE", {"id": "2"}), entry(4, "UPDATE", {"id": "2"}), entry(5, "INSERT", {"id": ""}), entry(6, "INSERT", {"status": "new"})], CHANGE_LOG)
    assert {r.row_id: r.image for r in cdc.database_snapshot(log).collect()} == {"1": {"id": "1", "note": None}, "2": {"id": "2"}}
    assert cdc.database_snapshot(log, NOON + dt.timedelta(minutes=2)).collect() == []
