from __future__ import annotations

import random

import numpy as np
import pytest

from shoplens.llm.periodic_runs import find_runs, periodic_runs


def expected(words: list, least: int = 6, periods: int = 4) -> list[tuple[int, int, int]]:
    """Every stretch of each period, longest first kept for the smallest period alone."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, periods * period):
                runs.setdefault((start, end), period)  # a multiple of it covers the same stretch
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def repetitive(rng: random.Random) -> list[str]:
    """Made-up words with phrases repeated, some inside others."""
    out: list[str] = []
    for _ in range(rng.randint(1, 6)):
        part = rng.choices("abc", k=rng.randint(1, 7))
        if rng.random() < 0.4:
            part = part * rng.randint(2, 6) + rng.choices("abcd", k=rng.randint(0, 2))
        out += part * rng.randint(1, 7)
    return out


def test_runs_match_plain_search():
    rng = random.Random(3)
    for trial in range(400):
        words = repetitive(rng)
        found = find_runs(np.array([ord(w) for w in words]))
        assert [tuple(r) for r in found.tolist()] == expected(words), words
    words = rng.choices("ab", k=3000)
    assert [tuple(r) for r in find_runs(np.array([ord(w) for w in words]), 5, 3).tolist()] == expected(words, 5, 3)
    with pytest.raises(ValueError):
        find_runs(np.arange(3), least_periods=2)


def test_documents(spark):
    long = " ".join(["over", "and"] * 60_000)
    rows = [(1, "x  a b a b\ta b A b a b a b a b a y", 0), (2, None, 0), (3, "", 0), (4, " \n ", 0), (5, long, 0),
            (6, "no no no no no no", 0), (6, "no no no no no no", 0), (7, "no no no no no", 0), (None, "é é é é é é é", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, [(8, 8, 2)], "x a b a b a b A b a y"), (2, [], ""), (3, [], ""), (4, [], ""),
        (5, [(0, 120_000, 2)], "over and"), (6, [(0, 6, 1)], "no"), (6, [(0, 6, 1)], "no"), (7, [], "no no no no no"),
        (None, [(0, 7, 1)], "é")], key=str)
    assert periodic_runs(docs.where("doc_id < 0")).collect() == []


def test_runs_do_not_cross_documents(spark):
    docs = spark.createDataFrame([(i, "la la la la") for i in range(5)], "doc_id bigint, text string").coalesce(1)
    assert all(r.runs == [] for r in periodic_runs(docs).collect())
