from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import source_mix
from shoplens.llm.source_mix import PARTS, mix, round_last, settle, targets


def shares(sizes: list[float], weights: list[float], most: float) -> list[float]:
    """Share all words by weight, cut what is over the limit, and share that again."""
    target, left = [0.0] * len(sizes), float(sum(sizes))
    while left > 1e-6:
        below = [i for i, size in enumerate(sizes) if target[i] < most * size - 1e-9]
        unit = left / sum(weights[i] for i in below)
        left = 0.0
        for i in below:
            target[i] += unit * weights[i]
            left += max(0.0, target[i] - most * sizes[i])
            target[i] = min(target[i], most * sizes[i])
    return target


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(1)
    for n in (1, 4, 25):
        rows = [(i, [5, 2, 1][i % 3], rng.choice([0, 1, 10, 300, 5000])) for i in range(n)] + [(n, 5, 40)]
        df = spark.createDataFrame(rows, "i int, weight int, source_size bigint")
        found = [r.target for r in targets(df, sum(r[2] for r in rows), 3).orderBy("i").collect()]
        assert found == pytest.approx(shares([r[2] for r in rows], [r[1] for r in rows], 3))


def test_settling_keeps_words_and_averages():
    rng = random.Random(5)
    size = [40, 30, 12, 5, 5, 1]
    seen = Counter()
    for _ in range(4000):
        part = [round(0.3 * s * PARTS) for s in size]
        after, held = settle(size, part, [rng.random() for _ in size])
        assert sum(after) == sum(part)
        assert all(p in (0, s * PARTS) or i == held for i, (p, s) in enumerate(zip(after, size)))
        seen.update({i: p / s / PARTS for i, (p, s) in enumerate(zip(after, size))})
    assert all(abs(seen[i] / 4000 - 0.3) < 0.04 for i in range(len(size)))


def test_long_last_document_is_made_up_for():
    size = np.array([9000, 700, 300, 300, 90, 20, 5])
    part = np.array([0.4 * 9000 * PARTS, 0, 0, 0, 0, 20 * PARTS, 0]).astype(int)  # 3620 words wanted
    after = round_last(size, part)
    assert set(after // PARTS) <= {0, *size.tolist()} and after.sum() // PARTS == 1415


def test_mix(spark, monkeypatch):
    """Small groups, so that the tree has several levels; one source holds a third of all documents."""
    monkeypatch.setattr(source_mix, "GROUP", 20)
    rng = random.Random(2)
    rows = [(i, "la " * rng.choice([0, 1, 7, 40, 200]), rng.choice(["a", "a", "b", "c", "d", None]), 0) for i in range(3000)]
    rows += [(3000, None, "a", 0), (3001, "la " * 9000, "a", 0), (3002, "la", "alone", 0), (3002, "la", "alone", 0), (3003, "la", "unnamed", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    weights = spark.createDataFrame([("a", 1), ("b", 5), ("c", 2), ("d", 1), (None, 5), ("alone", 2)], "source string, weight int")
    found = mix(docs, weights).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len((text or "").split())) for i, text, *_ in rows)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in found:
        assert r.taken == r.copies * r.size <= 3 * r.size and abs(r.copies - r.target / max(1, r.source_size)) < 1 or not r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    assert target.pop("unnamed") == taken.pop("unnamed") == 0
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    again = mix(docs.repartition(7, F.rand()), weights).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_no_documents_and_no_words(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id bigint, text string, source string")
    assert sorted((r.doc_id, r.size, r.target, r.taken) for r in mix(docs, weights).collect()) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]
    assert mix(docs.where("doc_id < 0"), weights).collect() == []
