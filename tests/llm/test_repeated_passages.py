from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplens.llm.repeated_passages import repeated_passages, repeated_text, tune_bands, without_lines
from shoplens.llm.repeated_runs import repeated_runs
from tests.llm.made_texts import changed, components, sentence, shingles


def test_matches_all_pairs_of_paragraphs(spark):
    rng = random.Random(4)
    shared = [sentence(rng, n) for n in (20, 60, 61, 200, 15)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "\n\n \n"), (3, shared[1] + "\n" + shared[1])]
    for i in range(4, 60):
        lines = [sentence(rng, rng.randint(1, 80)) for _ in range(rng.randint(0, 5))]
        copy = rng.choice(shared)
        lines.insert(rng.randint(0, len(lines)), changed(rng, copy, 1) if rng.random() < 0.4 else copy)
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("line", F.lit("x")).withColumn("id", F.lit(0))
    sets = {(i, n): s for i, t in rows for n, line in enumerate((t or "").split("\n")) if len(s := shingles(line)) >= 16}
    least = components(sets, 80)
    copied = {c for k, c in least.items() if k != c}
    want = {(*k, *c, k == c) for k, c in least.items() if c in copied}
    assert {tuple(r) for r in repeated_passages(docs).collect()} == want


def test_bands_reach_the_recall():
    bands, rows = tune_bands(0.8, 0.999, 16)
    assert bands * rows <= 16 and 1 - (1 - 0.8**rows)**bands >= 0.999


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_passages(docs).collect() == []
    text = sentence(random.Random(1), 30)
    docs = spark.createDataFrame([(None, text), (5, text), (5, text)], docs.schema)
    assert [tuple(r) for r in repeated_passages(docs).collect()] == [(5, 0, 5, 0, True)] * 2


def test_lines_are_cut_out(spark):
    df = spark.createDataFrame([("a\nb\nc", [1]), ("a", [0]), (None, [0]), ("a\nb", None)], "t string, n array<int>")
    assert [r[0] for r in df.select(without_lines("t", "n")).collect()] == ["a\nc", "", None, "a\nb"]


def test_runs_inside_other_lines_are_cut_out(spark):
    rng = random.Random(8)
    run, wrapped, short = sentence(rng, 55), sentence(rng, 40).split(" "), sentence(rng, 19)
    loud = run.replace("ka", "KA")
    texts = [f"{sentence(rng, 30)} {run} {sentence(rng, 30)}\n{short}", f"é {sentence(rng, 40)}\n{sentence(rng, 40)} {loud} end\n{short} x",
             sentence(rng, 9) + "\n" + " ".join(wrapped), "\n".join(" ".join(wrapped[i:i + 8]) for i in range(0, 40, 8)) + "\nlast words",
             "ka lo " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = repeated_text(docs).collect()
    gone = {i: [r for r in found if r.doc_id == i and not r.kept] for i in range(5)}
    assert not gone[0] and not gone[2]
    assert [(texts[1][r.begin:r.end], r.line, r.passage_doc, r.passage_line) for r in gone[1]] == [(loud, 1, 0, 0)]
    assert [(texts[3][r.begin:r.end], r.passage_doc, r.passage_line) for r in gone[3]] == [(texts[3][:-11], 2, 1)]
    spans = [(t, None, [(r.begin, r.end) for r in gone[i]]) for i, t in enumerate(texts)]
    cut = [r[0] for r in spark.createDataFrame(spans, "t string, n array<int>, s array<struct<begin:int,end:int>>").select(
        without_lines("t", "n", "s")).collect()]
    assert cut[0] == texts[0] and cut[2] == texts[2] and cut[3] == "last words"
    assert cut[1] == texts[1].replace(loud + " ", "") and cut[4] == ("ka lo " * 10).strip()


def test_every_repeated_run_is_found(spark):
    """Against all runs of twenty words, in texts spliced from few sentences."""
    rng = random.Random(5)
    parts = [sentence(rng, rng.randint(5, 70)) for _ in range(25)]
    rows = [(i, rng.choice([" ", "\n"]).join(rng.choices(parts, k=4) + [sentence(rng, 9)])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    nothing = docs.where("doc_id < 0").selectExpr("doc_id", "0 AS line")
    first: dict[tuple, tuple] = {}
    want, got = set(), set()
    for i, text in rows:
        words = text.lower().split()
        for p in range(len(words) - 19):
            if first.setdefault(tuple(words[p:p + 20]), (i, p)) != (i, p):
                want |= {(i, w) for w in range(p, p + 20)}
    texts = dict(rows)
    for r in repeated_runs(docs, nothing).where("NOT kept").collect():
        start = len(texts[r.doc_id][:r.begin].split())
        got |= {(r.doc_id, w) for w in range(start, start + len(texts[r.doc_id][r.begin:r.end].split()))}
    assert want and got == want
