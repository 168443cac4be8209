from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import top_products as tp


def expected(vectors: np.ndarray, queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:k]
        out += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    return out


def test_matches_all_products(spark, monkeypatch):
    """Small blocks; few different values, so that many scores tie."""
    for name, size in (("QUERY_BLOCK", 16), ("CANDIDATE_BLOCK", 150), ("STEP", 32)):
        monkeypatch.setattr(tp, name, size)
    draw = np.random.default_rng(5)
    vectors = draw.integers(-3, 4, (700, 12)) * draw.integers(0, 9, (700, 1))
    vectors[100:140] = vectors[100]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<bigint>")
    odd = spark.createDataFrame([(-1, None), (-2, [1, None]), (None, [9] * 12)], df.schema)
    df = df.union(odd).withColumn("score", F.lit("x")).withColumn("r", F.lit(0))
    found = tp.top_products(df.where("id % 20 = 0"), df, 7)
    assert sorted(map(tuple, found.collect())) == expected(vectors, list(range(0, 700, 20)), 7)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [0, 0])], "id bigint, vector array<bigint>")
    found = sorted(map(tuple, tp.top_products(df.where("id = 0"), df, 20).collect()))
    assert found == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert tp.top_products(df.where("id < 0"), df).collect() == []
    assert tp.top_products(df, df.where("id < 0")).collect() == []
