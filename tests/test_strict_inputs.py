"""Text that is almost right, made up for these tests, and tables that go on after upkeep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.text import is_digits, is_exact_datetime_text, is_plain_decimal
from shoplens.operators import alerts, cdc, ingest


@pytest.mark.parametrize("payload, reason", [
    ('{"mid":"a","ts":5}', None), (' {"mid":"a","ts":5}\n', None), ('{"mid":"a","ts":5} trailing', "bad_json"),
    ("{'mid':'a','ts':5}", "bad_json"), ('{"mid":"a","ts":5}{"mid":"a","ts":5}', "bad_json"),
    ('{"mid":"a","ts":5},{"mid":"a","ts":5}', "bad_json"), ('[{"mid":"a","ts":5}]', "bad_json"), ("5", "bad_json"),
    ("", "bad_json"), ("null", "bad_json"), (None, "bad_json"), ('{"mid":"a","ts"', "bad_json"), ("{}", "missing_mid"),
    ('{"mid":"a","ts":"5"}', "bad_ts"), ('{"mid":"a","ts":5}]', "bad_json"), ('{"mid":"a","ts":5}] junk', "bad_json"),
    ('{"mid":"a","ts":5}],[1', "bad_json"), ('{"mid":"a","ts":5},{"~end":"1"}]', "bad_json"), ('{"mid":"a","ts":NaN}', "bad_json"),
])
def test_only_one_json_object_is_a_launch(spark, payload, reason):
    df = spark.createDataFrame([("t", 0, 1, payload)], "topic string, part_no int, msg_offset bigint, payload string")
    assert ingest.classify_launches(df).first().reason == reason


def test_a_last_line_feed_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("5.00", "41", "2024-05-06 01:02:03"), ("5.00\n", "41\n", "2024-05-06 01:02:03\n")], "a string, b string, c string")
    found = df.select(is_plain_decimal(F.col("a")), is_digits(F.col("b")), is_exact_datetime_text(F.col("c"))).collect()
    assert [tuple(r) for r in found] == [(True,) * 3, (False,) * 3]


def test_rule_types_are_trimmed_of_any_white_space(spark):
    rules = spark.createDataFrame([("order_info", "INSERT,\tupdate\n, ,", "T")], "table_name string, types string, topic string")
    assert {r.event_type for r in cdc.rule_expansion(rules).collect()} == {"INSERT", "UPDATE"}


def launch(spark, mid: str, day: int):
    return spark.sql(f"""SELECT 'T' AS topic, 0 AS part_no, {day}L AS msg_offset, '{mid}' AS mid, '' AS uid, '' AS appid, '' AS area, '' AS os,
                         '' AS ch, '' AS type, '' AS vs, '00' AS log_hour, {day}L AS ts, DATE'2024-05-0{day}' AS log_date""")


def test_last_window_of_each_minute(spark):
    windows = spark.createDataFrame([("a", s) for s in range(0, 15)], "mid string, start bigint")
    slide, size = alerts.SLIDE_MS, alerts.WINDOW_MS
    want = {}
    for s in range(15):
        want[(s * slide + size) // 60_000] = s
    assert sorted(r.start for r in alerts.last_in_minute(windows).collect()) == sorted(want.values())
