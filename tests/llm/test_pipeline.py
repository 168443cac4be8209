"""Each stage of the corpus pipeline on made-up documents with odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.made_texts import changed, sentence

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
RUDE = "grubnak zolfrit vexhulp dromsk"  # made-up insults


def rows(texts: dict) -> list[tuple]:
    return [(i, text, "en", "made", None if text is None else len(text)) for i, text in texts.items()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Labelled documents, a tenth of them toxic, and one benchmark item."""
    rng, root = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: sentence(rng, 60) + (f" {RUDE} {RUDE}" if i % 10 == 0 else "") for i in range(600)}
    spark.createDataFrame(rows(texts), SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in texts], "doc_id bigint, toxic int").write.parquet(f"{root}/labels.parquet")
    item = sentence(random.Random(7), 30)
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def kept(spark, folder, stage, texts) -> dict:
    """What a stage keeps; empty texts, nulls, a very long text and a column of the stage's own come along."""
    odd = {9001: None, 9002: "", 9003: " \n", 9004: " ".join(sentence(random.Random(i), 1) + str(i) for i in range(30_000))}
    docs = spark.createDataFrame(rows(texts | odd), SCHEMA)
    assert stage(spark, docs.where("doc_id < 0"), folder).collect() == []
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    found = {r.doc_id: r.text for r in out.collect()}
    assert found.keys() & odd.keys() >= {9001, 9002, 9003, 9004}
    return {i: text for i, text in found.items() if i < 9000}


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    left = kept(spark, folder, pipeline.drop_toxic, texts)
    assert left == {i: text for i, text in texts.items() if i % 10}


def test_one_near_duplicate_stays(spark, folder):
    rng = random.Random(8)
    first = sentence(rng, 300)
    texts = {5: first, 3: changed(rng, first, 3), 8: first, 1: sentence(rng, 300)}
    assert kept(spark, folder, pipeline.drop_near_duplicates, texts) == {3: texts[3], 1: texts[1]}


def test_repeated_passages_stay_once(spark, folder):
    rng = random.Random(9)
    passage = sentence(rng, 60)
    texts = {i: f"{sentence(rng, 40)}\n{passage}\n{sentence(rng, 40)}" for i in (1, 2)} | {3: passage, 4: sentence(rng, 80)}
    left = kept(spark, folder, pipeline.drop_repeated_passages, texts)
    assert left[1] == texts[1] and left[4] == texts[4] and 3 not in left
    assert left[2].split("\n")[0] == texts[2].split("\n")[0] and passage not in left[2]


def test_benchmark_items_go(spark, folder):
    rng, item = random.Random(10), sentence(random.Random(7), 30)
    texts = {1: sentence(rng, 50), 2: f"{sentence(rng, 20)} {item} {sentence(rng, 20)}", 3: sentence(rng, 5)}
    assert kept(spark, folder, pipeline.drop_contaminated, texts).keys() == {1, 3}


def test_stage_names_and_order():
    assert [stage for _, stage in pipeline.STAGES] == [
        pipeline.drop_toxic, pipeline.drop_near_duplicates, pipeline.drop_repeated_passages, pipeline.drop_contaminated,
        pipeline.to_tokens]
    assert len({name for name, _ in pipeline.STAGES}) == 5
