from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shoplens.llm import decontamination
from tests.llm.made_texts import lowered, sentence


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))


def expected(docs: list, items: list, window: int = 10) -> set[tuple]:
    phrases = {}
    for i, text in items:
        own = words(text)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            phrases.setdefault(tuple(own[at:at + window]), set()).add(i)
    sizes = {len(p) for p in phrases}
    out = set()
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for n in sizes:
            for at in range(len(own) - n + 1):
                if items_here := phrases.get(tuple(own[at:at + n])):
                    hit.update(range(at, at + n))
                    found |= items_here
        out.add((i, len(own), len(hit), tuple(sorted(found))))
    return out


def made_tables() -> tuple[list, list]:
    rng = random.Random(8)
    items = [(i, sentence(rng, rng.choice([1, 4, 9, 10, 11, 40]))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "?!"), (33, "ka ka ka ka ka ka ka ka ka ka ka ka"), (34, items[5][1])]
    docs = [(0, None), (1, ""), (2, "..."), (3, "ka " * 5000), (4, "KA, ka! " * 6)]
    for i in range(5, 80):
        parts = [sentence(rng, rng.randint(0, 60)) for _ in range(3)]
        own = words(rng.choice(items)[1])
        cut = rng.randint(0, max(0, len(own) - 10))
        parts.insert(1, rng.choice([" ", ", ", "\n"]).join(own[cut:cut + rng.choice([5, 10, 12, 40])]).title())
        docs.append((i, " ".join(parts)))
    return docs, items


def found_in(spark, docs: list, items: list) -> set[tuple]:
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").withColumns({c: F.lit("x") for c in ("words", "items", "id")})
    items = spark.createDataFrame(items, "item_id bigint, text string").withColumn("phrase", F.lit(1))
    found = decontamination.contamination(docs, items)
    return {(r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in found.collect()}


def test_matches_every_window(spark):
    docs, items = made_tables()
    assert found_in(spark, docs, items) == expected(docs, items)


def test_blocks_of_windows_add_up(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 150)
    docs, items = made_tables()
    assert found_in(spark, docs, items) == expected(docs, items)


def test_empty_tables(spark):
    docs, items = made_tables()
    assert found_in(spark, [], items) == set()
    assert all(x[2:] == (0, ()) for x in found_in(spark, docs, []))
