"""Figures from stored sketches against exact ones."""

from __future__ import annotations

import os
from itertools import combinations

import pytest

from shoplens.operators import ingest
from shoplens.plans import customers, orders
from shoplens.sources.tables import read_table


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_overlaps(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    reached: dict = {}
    for r in ingest.valid_launches(read_table(spark, folder, "launch_msgs")).select("mid", "log_date", "topic", "ch").distinct().collect():
        for kind, segment in (("day", r.log_date and str(r.log_date)), ("topic", r.topic), ("channel", r.ch)):
            if segment is not None:
                reached.setdefault((kind, segment), set()).add(r.mid)
    want = {(k, a, b): (reached[k, a], reached[k, b]) for (k, a), (other, b) in combinations(sorted(reached), 2) if k == other}
    found = {(r.kind, r.segment_a, r.segment_b): r for r in customers.audience_overlap(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, (a, b) in want.items():
        allowed = max(2, 0.05 * len(a | b))
        assert abs(found[key].both_est - len(a & b)) <= allowed and abs(found[key].either_est - len(a | b)) <= allowed


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_amount_quantiles(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    amounts: dict = {}
    for r in orders.order_table(spark, folder, ["create_date", "province_id", "total_amount"]).collect():
        for day in (r.create_date, None):
            amounts.setdefault((day, r.province_id), []).append(float(r.total_amount))
    found = customers.order_amount_quantiles(spark, folder).collect()
    assert {(r.create_date, r.province_id): r.orders for r in found} == {key: len(own) for key, own in amounts.items()}
    for r in found:
        own = amounts[r.create_date, r.province_id]
        for q, estimate in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < estimate for x in own) / len(own) <= q + 0.02
            assert sum(x <= estimate for x in own) / len(own) >= q - 0.02
