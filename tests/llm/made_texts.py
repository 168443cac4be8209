"""Random texts for tests, and plain versions of the sets that the operators compare."""

from __future__ import annotations

import random
import re

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "be", "or", "én", "ij", "pa", "vo"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def changed(rng: random.Random, text: str, words: int) -> str:
    """``text`` with so many of its words replaced."""
    found = text.split(" ")
    for i in rng.sample(range(len(found)), words):
        found[i] = sentence(rng, 1) + "x"
    return " ".join(found)


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}


def components(sets: dict, percent: int) -> dict:
    """The least key reachable from each over pairs whose sets are alike."""
    least = {k: k for k in sets}
    keys = sorted(k for k in sets if sets[k])
    links = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:]
             if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least
