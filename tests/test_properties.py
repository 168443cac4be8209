"""Property tests: the mark-and-prefix-sum window algorithms against brute force on
random small inputs (made up for the tests)."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import alerts, windows

DAY_MS = 86_400_000
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _brute_rolling(rows, size_ms, slide_ms):
    n = size_ms // slide_ms
    members = defaultdict(set)
    for mid, ts in rows:
        pane = ts // slide_ms
        for s in range(pane - n + 1, pane + 1):
            members[s * slide_ms].add(mid)
    return {s: len(m) for s, m in members.items()}


launch_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", " a"]),
                                 st.integers(min_value=0, max_value=3 * DAY_MS // 10_000)
                                 .map(lambda k: 1_700_000_000_000 + k * 10_000 + (k % 7) * 997)),
                       min_size=1, max_size=30)


@SETTINGS
@given(rows=launch_rows, n=st.integers(min_value=1, max_value=6))
def test_rolling_counts_equal_brute_force(spark, rows, n):
    slide = 10_000
    df = spark.createDataFrame(rows, "mid STRING, ts BIGINT")
    got = {r.window_start: r.cnt for r in windows.rolling_unique_devices(df, n * slide, slide).collect()}
    assert got == _brute_rolling(rows, n * slide, slide)
    est = {r.window_start: r.cnt_est for r in windows.approx_unique_devices(df, n * slide, slide).collect()}
    assert set(est) == set(got) and all(abs(est[k] - v) <= 2 for k, v in got.items())


def _brute_alerts(rows, n, slide, k):
    by_window = defaultdict(list)
    for mid, uid, evid, ts in rows:
        pane = ts // slide
        for s in range(pane - n + 1, pane + 1):
            by_window[(mid, s)].append((uid, evid))
    out = set()
    for (mid, s), evs in by_window.items():
        accounts = {u for u, e in evs if e == "coupon" and u is not None}
        if len(accounts) >= k and not any(e == "clickItem" for _, e in evs):
            out.add((mid, s))
    return out


event_rows = st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.sampled_from(["u1", "u2", "u3", None]),
                                st.sampled_from(["coupon", "coupon", "clickItem", "view", "Coupon", None]),
                                st.integers(min_value=0, max_value=120_000)), min_size=1, max_size=25)


@SETTINGS
@given(rows=event_rows, k=st.integers(min_value=1, max_value=3))
def test_alert_windows_equal_brute_force(spark, rows, k):
    slide, n = 5_000, 4
    full = [("T", 0, i, None, "event", mid, uid, "ios", "shop", "a", evid, "p", "q", "i", 1_700_000_000_000 + ts)
            for i, (mid, uid, evid, ts) in enumerate(rows)]
    schema = ("topic STRING, part_no INT, msg_offset BIGINT, arrival_ts TIMESTAMP, type STRING, mid STRING, "
              "uid STRING, os STRING, appid STRING, area STRING, evid STRING, pgid STRING, npgid STRING, "
              "itemid STRING, ts BIGINT")
    df = spark.createDataFrame(full, schema)
    got = {(r.mid, r.start) for r in alerts.alert_windows(df, k, n * slide, slide).collect()}
    want = _brute_alerts([(m, u, e, 1_700_000_000_000 + t) for m, u, e, t in rows], n, slide, k)
    assert got == want
    found = alerts.coupon_alerts(df, k, n * slide, slide).collect()
    assert {(r.mid, r.ts // slide - n) for r in found} == want
