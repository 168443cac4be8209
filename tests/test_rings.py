from __future__ import annotations

import random

from shoplens.operators.rings import abuse_rings

SCHEMA = "mid string, uids array<string>"


def expected(alerts: list[tuple[str, list[str]]]) -> list[tuple]:
    """Union-find over devices and accounts."""
    parent: dict = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for mid, uids in alerts:
        for uid in uids:
            parent[root((1, uid))] = root((0, mid))
        root((0, mid))
    rings: dict = {}
    for x in list(parent):
        rings.setdefault(root(x), []).append(x)
    return sorted((mid, min(ring)[1], sum(kind == 0 for kind, _ in ring), sum(kind == 1 for kind, _ in ring))
                  for ring in rings.values() for kind, mid in ring if kind == 0)


def test_rings_match_union_find(spark):
    """Random links, one long chain, one account of very many devices, and ids that are both."""
    rng = random.Random(4)
    alerts = [(f"m{rng.randrange(300)}", [str(rng.randrange(500)) for _ in range(rng.randint(0, 3))]) for _ in range(250)]
    alerts += [(f"c{i:03}", [f"link{i}", f"link{i + 1}"]) for i in range(200)]
    alerts += [(f"h{i}", ["shared", f"own{i}"]) for i in range(400)]
    alerts += [("7", ["8"]), ("8", ["9"]), ("é", ["7"]), ("", ["x"]), ("M1", ["x"])]
    alerts += alerts[:50]
    rng.shuffle(alerts)
    found = abuse_rings(spark.createDataFrame(alerts, SCHEMA))
    assert sorted(map(tuple, found.collect())) == expected(alerts)
    odd = spark.createDataFrame([(None, ["a"]), ("m", None), ("n", [None])], SCHEMA)
    assert sorted(map(tuple, abuse_rings(odd).collect())) == [("m", "m", 1, 0), ("n", "n", 1, 0)]
    assert abuse_rings(odd.where("mid = 'x'")).collect() == []
