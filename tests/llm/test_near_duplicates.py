from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import near_duplicates as nd
from tests.llm.made_texts import changed, components, sentence, shingles


def families(seed: int = 1) -> list[tuple[int, str | None]]:
    """Texts with exact and near copies, chains of small changes, and odd ones."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "one two", "ONE  two", "one two three", None, "a" * 200_000]
    for _ in range(25):
        base = sentence(rng, rng.choice([6, 40, 120, 400]))
        texts += [base, base.upper().replace("ÉN", "én"), sentence(rng, 50)]
        for _ in range(4):  # each a little further from the first
            base = changed(rng, base, max(1, len(base.split()) // 80))
            texts.append(base)
    texts.append(" ".join([sentence(rng, 30)] * 3000))
    rng.shuffle(texts)
    return list(enumerate(texts))


def expected(rows: list[tuple[int, str | None]]) -> set[tuple]:
    sets = {i: shingles(t) for i, t in rows}
    return {(i, len(sets[i]), c, c == i) for i, c in components(sets, 85).items()}


def test_matches_all_pairs(spark):
    rows = families()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {c: F.lit("other") for c in ("id", "node", "group", "digest", "component")})
    assert {tuple(r) for r in nd.near_duplicates(docs).collect()} == expected(rows)


def test_nodes_too_large_to_compare_lose_no_pair(spark, monkeypatch):
    """One word fills most of the sets, so every tree ends in nodes over the size."""
    monkeypatch.setattr(nd.nodes, "__defaults__", (nd.TREES, 1, 4))
    rows = families(2)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {tuple(r) for r in nd.near_duplicates(docs).collect()} == expected(rows)


def test_empty_table_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert nd.near_duplicates(docs).collect() == []
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (1, "a b c"), (None, "a b c"), (3, None)], docs.schema)
    found = sorted(tuple(r) for r in nd.near_duplicates(docs).collect())
    assert found == [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (3, 0, 3, True)]


@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_ids_of_other_types(spark, kind):
    docs = spark.createDataFrame([(7, "x y z"), (8, "x y z")], "n int, body string").select(F.col("n").cast(kind), "body")
    found = nd.near_duplicates(docs, "n", "body")
    assert found.where("kept").count() == 1 and dict(found.dtypes)["component_id"] == kind
