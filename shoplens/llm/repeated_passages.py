"""Passages that repeat across documents, by MinHash banding of paragraphs.

Paragraphs (lines) with equal sets of five-word shingles are collapsed first.  Signatures of
the rest are cut into bands; paragraphs that collide in a band are candidates, confirmed by
exact Jaccard similarity of their shingle sets.  Connected paragraphs form one passage, of
which the first occurrence stays.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.llm.near_duplicates import NODE_SIZE, likely_groups, paired_blocks, signatures
from shoplens.llm.repeated_runs import repeated_runs
from shoplens.llm.set_links import group_links, possible
from shoplens.operators.components import connected_components
from shoplens.sources.scratch import stored

PERCENT = 80
MIN_SHINGLES = 16  # distinct shingles of a passage; 20 words or more
RECALL = 0.999  # chance that two paragraphs at the threshold collide in some band
HASHES = 16  # most minwise values of a signature


def tune_bands(similarity: float, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands that reach ``recall`` at ``similarity``."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            best = (bands, rows)
    return best


def collisions(sets: DataFrame, bands: int, rows: int, size: int = NODE_SIZE) -> DataFrame:
    """(node, id): the sets of each band value that two or more share."""
    at = F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    keyed = sets.select("id", "tokens", at.alias("band")).select(
        "id", F.xxhash64("band", F.slice("tokens", F.col("band") * rows + 1, rows)).alias("node"))
    counts = stored(keyed.groupBy("node").agg(F.count("*").alias("members")).where("members > 1"), "bands")
    shared = keyed.join(counts, "node")
    return shared.where(F.col("members") <= size).select("node", "id").union(
        paired_blocks(shared.where(F.col("members") > size), size))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                      min_shingles: int = MIN_SHINGLES) -> DataFrame:
    """Every occurrence of a passage that occurs more than once: (id_col, line, passage_doc,
    passage_line, kept).

    ``line`` counts the lines of a text from 0; ``passage_doc`` and ``passage_line`` name the first
    occurrence, by id and line, which alone is ``kept``.  Shorter paragraphs, and null or empty
    texts, return nothing; so do rows without an id.  Rows that repeat an id repeat their lines,
    which are then decided together.
    """
    bands, rows = tune_bands(percent / 100)
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line", "text"))
    lines = lines.where(F.length("text") >= 2 * (min_shingles + 4) - 1)
    signed = signatures(lines.select(F.struct("doc", "line").alias("id"), "text"), bands, rows).where(
        F.col("n_shingles") >= min_shingles)
    signed = stored(signed.select("id.*", "n_shingles", "digest", "tokens"), "paragraphs")
    sets = stored(signed.groupBy("digest").agg(F.min(F.struct("doc", "line", "n_shingles", "tokens")).alias("first"),
                                               F.count("*").alias("uses"))
                  .select(F.col("digest").alias("id"), "first.*", "uses"), "sets")
    groups = stored(likely_groups(collisions(sets, bands, rows), sets, percent), "groups")
    wanted = sets.join(groups.select("id").distinct(), "id", "left_semi").select("id", "doc", "line")
    links = group_links(groups, possible(lines, wanted, "doc", "line").join(wanted, ["doc", "line"]).select("id", "text"), percent)
    passage = sets.join(connected_components(links), "id", "left").select(
        F.col("id").alias("digest"), F.coalesce("component", "id").alias("passage"), "doc", "line", "uses")
    first = passage.groupBy("passage").agg(F.min(F.struct("doc", "line")).alias("first"), F.sum("uses").alias("n")).where("n > 1")
    named = passage.select("digest", "passage").join(first, "passage").select("digest", "first")
    return signed.select("doc", "line", "digest").join(named, "digest").select(
        F.col("doc").alias(id_col), "line", F.col("first.doc").alias("passage_doc"), F.col("first.line").alias("passage_line"),
        ((F.col("doc") == F.col("first.doc")) & (F.col("line") == F.col("first.line"))).alias("kept"))


def repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All that repeats: paragraphs that are alike, and in what they leave, equal runs of words.

    Columns are those of ``repeated_runs``; ``begin`` and ``end`` are null where a whole line repeats.
    """
    lines = stored(repeated_passages(docs, id_col, text_col), "passages")
    runs = repeated_runs(docs, lines.where("NOT kept"), id_col, text_col)
    none = F.lit(None).cast("int")
    return lines.withColumns({"begin": none, "end": none}).select(runs.columns).union(runs)


@F.pandas_udf(StringType())
def without_lines(text: pd.Series, lines: pd.Series, *runs: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers, and without ``runs`` (begin, end) of characters.

    Lines of which a run leaves nothing go too."""
    def cut(value: str | None, numbers: object, spans: object) -> str | None:
        if value is None or (numbers is None and spans is None):
            return value
        gone, left, at = set(() if numbers is None else numbers), [], 0
        ordered = sorted((x["begin"], x["end"]) for x in (() if spans is None else spans))
        next_span, reach = 0, 0
        for i, line in enumerate(value.split("\n")):
            kept, begin, stop = [], at, at + len(line)
            touched = reach > at
            begin = max(begin, min(reach, stop))
            while next_span < len(ordered) and ordered[next_span][0] < stop:
                first, last = ordered[next_span]
                kept.append(value[begin:max(begin, first)])
                reach, touched, next_span = max(reach, last), True, next_span + 1
                begin = max(begin, min(reach, stop))
            kept.append(value[begin:stop])
            if i not in gone:
                rest = " ".join(x.strip() for x in kept if x.strip()) if touched else line
                left += [rest] if rest or not touched else []
            at = stop + 1
        return "\n".join(left)

    spans = runs[0] if runs else [None] * len(text)
    return pd.Series([cut(t, n, s) for t, n, s in zip(text, lines, spans)], dtype=object)
