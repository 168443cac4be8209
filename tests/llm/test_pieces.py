from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoplens.llm.pieces import decode, encode
from shoplens.llm.queries import piece_model
from tests.llm.made_texts import sentence


def texts() -> list[str | None]:
    rng = random.Random(6)
    odd = ["", " ", "  two  spaces  ", "\n", "\n\nab\n", "a", "日本語のテキスト。" * 60, "😀👍🏽 " * 200, "=" * 3000, "a b " * 900, " " * 2500,
           "the quick brown fox " * 200, "\t\r\n\x01" * 300, "▁ under ▁▁" * 90, "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(1500))]
    return [None, *odd, *[sentence(rng, rng.randint(1, 900)) for _ in range(30)]]


@pytest.mark.parametrize("chunk", [129, 400, 50_000])
def test_chunks_encode_as_the_whole_text_and_decode_to_it(spark, chunk):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({c: F.lit("x") for c in ("id", "part", "key", "ids")})
    model = piece_model()
    tokens = encode(docs, model, chunk_chars=chunk)
    ids: dict[int, list | None] = {}
    for r in tokens.orderBy("doc_id", "part").collect():
        ids[r.doc_id] = None if r.ids is None else ids.get(r.doc_id, []) + r.ids
    whole = SentencePieceProcessor(model_proto=model)
    assert ids == {i: None if t is None else whole.encode(t) for i, t in rows}
    again: dict[int, str | None] = {}
    for r in decode(tokens, model).orderBy("doc_id", "part").collect():
        again[r.doc_id] = None if r.text is None else again.get(r.doc_id, "") + r.text
    # The model reads its own mark for a space as a space.
    assert again == {i: None if t is None else t.replace("▁", " ") for i, t in rows}


def test_each_part_decodes_to_its_own_stretch_of_the_text(spark):
    rows = [(i, t) for i, t in enumerate(texts()) if "▁" not in (t or "")] * 2
    model = piece_model()
    tokens = encode(spark.createDataFrame(rows, "doc_id bigint, text string"), model, chunk_chars=200, with_source=True)
    found = decode(tokens, model, keep=("source",)).collect()
    assert all(r.text == r.source for r in found)
    assert sum(len(r.source or "") for r in found) == sum(len(t or "") for _, t in rows)
    assert sum(r.part == 0 for r in found) == len(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert encode(docs, piece_model()).collect() == []
