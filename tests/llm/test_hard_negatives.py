from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives as hn


def expected(ids, labels, vectors, anchors, positives=5, negatives=10, low=30, high=90) -> list[tuple]:
    out = []
    for a in anchors:
        scores = (vectors @ vectors[a]).tolist()
        order = sorted((i for i in range(len(ids)) if ids[i] != ids[a]), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            out += [(ids[a], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:negatives])]
    return sorted(tuple(map(int, row)) for row in out)


def frame(spark, labels, vectors):
    return spark.createDataFrame([(i, int(y), v.tolist()) for i, (y, v) in enumerate(zip(labels, vectors))],
                                 "id bigint, label int, vector array<bigint>")


def test_matches_all_products(spark, monkeypatch):
    """Small blocks and panels; few different values, so that many scores tie; one label holds half of the rows."""
    for name, size in (("ANCHOR_BLOCK", 16), ("ROW_BLOCK", 200), ("ANCHORS_AT_ONCE", 5), ("PANEL", 3), ("TRIAL", 4)):
        monkeypatch.setattr(hn, name, size)
    draw = np.random.default_rng(4)
    for spread in (1, 60):
        centre = draw.integers(-3, 4, (6, 10)) * spread
        labels = draw.integers(0, 10, 900).clip(max=5)
        vectors = centre[labels] + draw.integers(-4, 5, (900, 10)) * spread // 2
        vectors[200:260], labels[200:260] = vectors[200], labels[200]
        df = frame(spark, labels, vectors)
        odd = spark.createDataFrame([(-1, 1, None), (-2, 1, [1, None]), (-3, None, [9] * 10), (None, 1, [9] * 10)], df.schema)
        df = df.union(odd).withColumn("windows", F.lit("x")).withColumn("rank", F.lit(0))
        found = sorted(map(tuple, hn.hard_negatives(df.where("id % 20 = 0"), df).collect()))
        want = expected(np.arange(900), labels, vectors, range(0, 900, 20))
        assert len(want) > 500 and found == want


def test_very_large_components(spark):
    """Products beyond the whole numbers that a double holds."""
    draw = np.random.default_rng(8)
    vectors = draw.integers(2**28, 2**29, (60, 4))
    labels = np.arange(60) % 3
    found = hn.hard_negatives(frame(spark, labels, vectors).where("id < 5"), frame(spark, labels, vectors), 3, 4)
    assert sorted(map(tuple, found.collect())) == expected(np.arange(60), labels, vectors, range(5), 3, 4)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, 1, [1, 1]), (0, 1, [1, 1]), (1, 1, [10]), (2, 2, [5]), (2, 2, [5]), (3, 2, [2])],
                               "id bigint, label int, vector array<bigint>")
    found = sorted(map(tuple, hn.hard_negatives(df.where("id = 0"), df).collect()))
    assert found == [(0, 1, 1, 2, 10, 5), (0, 1, 2, 2, 10, 5)]
    assert hn.hard_negatives(df.where("id < 0"), df).collect() == []
    assert hn.hard_negatives(df, df.where("id < 0")).collect() == []
