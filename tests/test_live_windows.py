"""Live rolling windows against a sequential rule, on made-up launches with a stated arrival order."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from shoplens.sources.tables import LAUNCH_MSGS
from shoplens.streaming import rolling

SLIDE, SIZE, DELAY = 10_000, 60_000, 2_000
T = dt.datetime(2021, 5, 30, tzinfo=dt.timezone.utc)


def expected(launches: list[tuple[str, int]], size: int = SIZE) -> dict[int, int]:
    """Each launch counts in its windows whose end the watermark has not reached; the closed ones are returned."""
    devices: dict[int, set] = {}
    latest = None
    for mid, ts in launches:
        for end in range((ts // SLIDE + 1) * SLIDE, (ts // SLIDE) * SLIDE + size + 1, SLIDE):
            if latest is None or end > latest - DELAY:
                devices.setdefault(end, set()).add(mid)
        latest = ts if latest is None else max(latest, ts)
    return {end: len(mids) for end, mids in devices.items() if end <= latest - DELAY}


def run(spark, folder, launches: list[tuple[str, int]], cuts: list[int]) -> dict[int, int]:
    rows = [("SHOP_STARTUP", 0, i, T + dt.timedelta(milliseconds=300 * i), json.dumps({"mid": mid, "ts": ts}))
            for i, (mid, ts) in enumerate(launches)]
    roots = [str(folder / name) for name in ("windows", "panes", "progress")]
    for batch_id, (a, b) in enumerate(zip([0] + cuts, cuts + [len(rows)])):
        handle = rolling.batch_handler(spark, *roots, size_ms=SIZE, slide_ms=SLIDE)  # a new one, as after a restart
        handle(spark.createDataFrame(rows[a:b], LAUNCH_MSGS), batch_id)
        handle(spark.createDataFrame(rows[a:b], LAUNCH_MSGS), batch_id)  # replayed
    found = rolling.report(spark, roots[0]).collect()
    assert len({r.window_start for r in found}) == len(found)
    assert all(r.line == f"window [{r.window_start},{r.window_end}] is triggered. cnt: {r.cnt}" for r in found)
    return {r.window_end: r.cnt for r in found}


def test_late_launch_counts_in_open_windows_only(spark, tmp_path):
    base = 1_000_000_000
    launches = [("a", base + 9_000), ("b", base + 15_000),
                ("c", base + 9_500),    # 5.5 s late: the window that ended at 10 s closed at 12 s
                ("d", base + 71_999), ("e", base + 65_000), ("f", base + 500_000)]
    found = run(spark, tmp_path, launches, [2, 4])
    assert found[base + 10_000] == 1 and found[base + 20_000] == 3 and found[base + 60_000] == 3
    assert found[base + 70_000] == 2  # b, and e in time by a millisecond
    assert found == expected(launches)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_batches(spark, tmp_path, seed):
    rng = random.Random(seed)
    now, launches = 1_000_000_000, []
    for _ in range(150):
        now += rng.choice([0, 500, 3_000, 9_000])
        launches.append((f"m{rng.randrange(12)}", now - rng.choice([0, 0, 1_000, 4_000, 30_000, 90_000])))
    assert run(spark, tmp_path, launches, sorted(rng.sample(range(1, 150), 3))) == expected(launches)
