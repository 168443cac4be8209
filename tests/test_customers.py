"""Reports on buyers and devices against their reference SQL, and what they promise."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplens.plans import customers as plans
from shoplens.plans import orders
from tests.compare import duck_rows, spark_rows
from tests.conftest import duck

CASES = {
    "device_retention": (plans.device_retention, plans.DEVICE_RETENTION_SQL),
    "repeat_buyers": (plans.repeat_buyers, plans.REPEAT_BUYERS_SQL),
    "order_outcomes": (plans.order_outcomes, plans.ORDER_OUTCOMES_SQL),
    "buyer_history": (plans.buyer_history, plans.BUYER_HISTORY_SQL),
    "purchase_funnel": (plans.purchase_funnel, plans.PURCHASE_FUNNEL_SQL),
    "bought_together": (plans.bought_together, plans.BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, folder_name, name):
    job, sql = CASES[name]
    folder = os.path.join(data_root, folder_name)
    found = job(spark, folder)
    got = spark_rows(found, found.columns)
    assert got and got == duck_rows(duck(folder), sql, found.columns)


def test_last_profile_version_is_the_current_profile(spark, sf001):
    fields = ["user_id", "login_name", "user_gender", "user_age", "user_level"]
    last = plans.buyer_history(spark, sf001).where("valid_to IS NULL")
    assert spark_rows(last, fields) == spark_rows(orders.cdc_latest_users(spark, sf001), fields)


def test_outcomes_add_up_to_the_gross_revenue(spark, sf001):
    found = plans.order_outcomes(spark, sf001)
    assert found.where("gross <> paid + cancelled + deleted + open").isEmpty()
    assert spark_rows(found, ["create_date", "gross"]) == spark_rows(orders.gmv_total(spark, sf001), ["create_date", "gmv"])


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_profile_as_ordered_matches_row_by_row_lookup(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    versions: dict = {}
    for r in plans.buyer_history(spark, folder).collect():
        versions.setdefault(r.user_id, []).append(r)
    made = {r.id: r.create_time for r in orders.order_table(spark, folder, ["create_time"]).collect()}
    attributes = ("user_gender", "user_age", "user_level")
    want = []
    for line in orders.sale_detail(spark, folder).collect():
        then = dt.datetime.fromisoformat(made[line.order_id])
        held = [v for v in versions.get(line.user_id, []) if v.valid_from <= then]
        profile = max(held, key=lambda v: v.version) if held else None
        want.append(tuple(getattr(profile, c, None) if c in attributes else line[c] for c in line.__fields__))
    found = plans.sale_detail_as_ordered(spark, folder)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert any(row[found.columns.index("user_level")] is not None for row in want)
