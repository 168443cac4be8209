"""Toxicity and quality scores: exact neighbours, and accuracy on rows not learnt from."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import quality, toxicity
from tests.llm.made_texts import sentence

RUDE = ["grubnak", "zolfrit", "vexhulp", "dromsk"]  # made-up insults for these tests
WORDS = sentence(random.Random(0), 300).split()


def labelled(n: int, seed: int = 3, share: float = 0.0) -> list[tuple[int, str, int]]:
    """Texts of label 1 hold made-up insults in capitals among ordinary words: six, and ``share`` of the length."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label, own = int(rng.random() < 0.3), rng.choices(WORDS, k=rng.randint(20, 80))
        for _ in range(label * (6 + int(share * len(own)))):
            own.insert(rng.randint(0, len(own)), (rng.choice(RUDE) + rng.choice(["", "en", "ish"])).upper())
        rows.append((i, " ".join(own), label))
    return rows


def tables(spark, rows: list):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    labels = docs.where("doc_id % 5 <> 0").select(F.col("doc_id").alias("id"), "label")
    return docs, docs.select(F.col("doc_id").alias("id"), "text"), labels


def accuracy(rows: list, scores: dict[int, float]) -> float:
    held = [r for r in rows if r[0] % 5 == 0]
    return sum((scores[i] >= 0.5) == bool(y) for i, _, y in held) / len(held)


def test_toxicity_on_held_out_rows(spark):
    rows = labelled(600)
    docs, texts, labels = tables(spark, rows)
    index = toxicity.fit_examples(texts, labels)
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, " ".join(["ka lo"] * 100_000), 0)], docs.schema)
    found = toxicity.toxicity(docs.union(odd).withColumn("id", F.lit("x")), index).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 603 and all(0 <= s <= 1 for s in scores.values())
    assert accuracy(rows, scores) > 0.97
    assert scores[-1] == scores[-2] < 0.5 and scores[-3] < 0.5
    assert all(r.evidence[0].label == 1 for r in found if r.score > 0.9)


def test_nearest_examples_are_exact():
    """Against all cosines, over more blocks than one."""
    draw = np.random.default_rng(2)
    n, size = 500, 40
    dense = draw.random((n, size)) * (draw.random((n, size)) < 0.12)
    dense[:, 0] += 0.01
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    row, place = np.nonzero(dense)
    index = toxicity.build_index(np.arange(size), np.ones(size), np.arange(n), np.arange(n) % 2 * 1.0, row, place, dense[row, place])
    for i in range(0, n, 17):
        own = np.flatnonzero(dense[i])
        best, cosine = index.nearest(own, dense[i, own], 15)
        want = np.sort(dense @ dense[i])[::-1][:15]
        assert np.allclose(cosine, want) and index.ids[best[0]] == i


def test_quality_on_held_out_rows(spark):
    rows = labelled(600, 9, 0.5)
    docs, texts, labels = tables(spark, rows)
    vectors, net = quality.fit_quality(texts, labels)
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "ka lo " * 100_000, 0)], docs.schema)
    scores = {r.doc_id: r.score for r in quality.quality(docs.union(odd).withColumn("id", F.lit("x")), vectors, net).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    assert accuracy(rows, scores) > 0.95 and scores[-1] == scores[-2]


def test_without_labels_or_documents(spark):
    docs, texts, labels = tables(spark, labelled(30))
    none = labels.where("id < 0")
    assert {r.score for r in toxicity.toxicity(docs, toxicity.fit_examples(texts, none)).collect()} == {0.0}
    assert {r.score for r in quality.quality(docs, *quality.fit_quality(texts, none)).collect()} == {0.5}
    empty = texts.where("id < 0")
    assert toxicity.toxicity(docs.where("doc_id < 0"), toxicity.fit_examples(empty, labels)).collect() == []
    assert quality.quality(docs.where("doc_id < 0"), *quality.fit_quality(empty, labels)).collect() == []
