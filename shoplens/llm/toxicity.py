"""Toxicity scores from the nearest labelled examples.

Texts are vectors of TF-IDF weights over the terms that speak for toxicity: words, and word
beginnings, which catch inflected and made-up forms.  The nearest examples by exact cosine
vote with a weight that falls with their distance, and the votes are calibrated on the
examples themselves, each left out of its own vote.

Examples lie in an inverted index in blocks.  Each block knows the greatest weight of every
term in it, so a text's best possible cosine in a block is known before its postings are
read; blocks are visited from the most promising, until none can hold a nearer example.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shingles import slices, word_hashes
from shoplens.sources.scratch import stored

EXAMPLES = 10_000  # most labelled rows that the index holds
TERMS = 2_000  # most terms of the vocabulary
SIGNIFICANT = 40.0  # least chi-square of a term; by chance 1 in 4 billion terms reaches it
NEIGHBOURS = 15
BLOCK = 64
BEGINNING = 5  # bytes of a word's beginning

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes (signed 64-bit) of all rows, and the row of each."""
    whole, counts = word_hashes(column, _LETTERS)
    start, _ = word_hashes(column, _LETTERS, prefix=BEGINNING)
    row = np.repeat(np.arange(len(column)), counts)
    return np.concatenate([whole, start ^ np.uint64(1)]).view(np.int64), np.concatenate([row, row])


def known_terms(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place in the sorted vocabulary, uses) of the terms that ``vocabulary`` holds."""
    if not len(vocabulary):
        return (np.empty(0, np.int64),) * 3
    found, row = terms(column)
    place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
    hit = vocabulary[place] == found
    pair, uses = np.unique(row[hit] * len(vocabulary) + place[hit], return_counts=True)
    return pair // len(vocabulary), pair % len(vocabulary), uses


def choose_terms(examples: DataFrame) -> np.ndarray:
    """The terms of ``examples`` (text, label) that are significantly more common under label 1.

    Copies of a text count once: what is rare but for them says nothing about other texts."""
    examples = examples.select("text", "label").dropDuplicates(["text"])

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, row = terms(part["text"])
            order = np.lexsort((found, row))
            found, row = found[order], row[order]
            new = np.concatenate([[True], (found[1:] != found[:-1]) | (row[1:] != row[:-1])])[:len(found)]
            yield pa.record_batch([pa.array(found[new]), part["label"].take(pa.array(row[new]))], names=["term", "label"])

    n, ones = examples.agg(F.count("*"), F.sum("label")).first()
    if not n or not 0 < ones < n:
        return np.empty(0, np.int64)
    used, hits = F.col("used"), F.col("hits")
    off = hits * n - used * ones
    chi = F.when(used < n, off * off / (used * (n - used)) * n / (ones * (n - ones))).otherwise(0.0)
    chosen = (examples.mapInArrow(distinct, "term bigint, label int").groupBy("term")
              .agg(F.count("*").cast("double").alias("used"), F.sum("label").cast("double").alias("hits"))
              .where(off > 0).withColumn("chi", chi).where(F.col("chi") >= SIGNIFICANT)
              .orderBy(F.desc("chi"), "term").limit(TERMS).select("term").collect())
    return np.sort(np.array([r.term for r in chosen], np.int64))


def document_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of rows of ``docs`` (text), and of rows that hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slices(batches):
            total[-1] += batch.num_rows
            total[:-1] += np.bincount(known_terms(batch["text"], vocabulary)[1], minlength=len(vocabulary))
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place int, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(vocabulary) + 1, np.int64)
    for row in rows:
        total[row.place] = row.n
    return int(total[-1]), total[:-1]


def unit_weights(row: np.ndarray, place: np.ndarray, uses: np.ndarray, idf: np.ndarray, rows: int) -> np.ndarray:
    weight = (1 + np.log(uses)) * idf[place]
    return weight / np.sqrt(np.bincount(row, weight**2, rows))[row]


@dataclass
class ExampleIndex:
    """Labelled examples with postings by block and term, and each block's greatest weights."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # by block: first posting of each term, example, weight
    greatest: np.ndarray  # term x block
    base_rate: float  # share of label 1 among examples without any term
    steps: tuple[np.ndarray, np.ndarray] = field(default=(np.array([0.0, 1.0]), np.array([0.0, 1.0])))

    def nearest(self, place: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples with the ``k`` greatest positive cosines, ties to the lesser index."""
        bound = weight @ self.greatest[place]
        best, cosine = np.empty(0, np.int64), np.empty(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or len(best) >= k and bound[b] < cosine[-1] - 1e-12:
                break
            first, example, own = self.blocks[b]
            score = np.zeros(BLOCK)
            for t, w in zip(place, weight):
                score[example[first[t]:first[t + 1]]] += w * own[first[t]:first[t + 1]]
            found = np.flatnonzero(score > 0)
            best, cosine = np.concatenate([best, found + b * BLOCK]), np.concatenate([cosine, score[found]])
            keep = np.lexsort((best, -cosine.round(12)))[:k]
            best, cosine = best[keep], cosine[keep]
        return best, cosine

    def vote(self, best: np.ndarray, cosine: np.ndarray) -> float:
        """Share of label 1 among neighbours, weighted by 1 / (distance + 0.1), with one neighbour
        at the greatest distance that votes the base rate."""
        pull = 1 / (1.1 - np.minimum(cosine, 1))
        return float((pull @ self.labels[best] + self.base_rate) / (pull.sum() + 1))


def build_index(vocabulary: np.ndarray, idf: np.ndarray, ids: np.ndarray, labels: np.ndarray, row: np.ndarray,
                place: np.ndarray, weight: np.ndarray) -> ExampleIndex:
    """Index the examples, alike ones side by side, and calibrate their votes."""
    strongest = np.full(len(ids), len(vocabulary))
    order = np.argsort(weight, kind="stable")
    strongest[row[order]] = place[order]
    ranks = np.argsort(np.lexsort((ids, strongest)))
    by_rank = np.argsort(ranks)
    order = np.argsort(ranks[row], kind="stable")
    row, place, weight, n_blocks = ranks[row][order], place[order], weight[order], -(-len(ids) // BLOCK)
    greatest = np.zeros((len(vocabulary), max(1, n_blocks)))
    np.maximum.at(greatest, (place, row // BLOCK), weight)
    blocks = []
    for b in range(n_blocks):
        own = np.flatnonzero(row // BLOCK == b)
        own = own[np.lexsort((row[own], place[own]))]
        blocks.append((np.searchsorted(place[own], np.arange(len(vocabulary) + 1)).astype(np.int32), row[own] % BLOCK, weight[own]))
    labels = labels[by_rank]
    empty = np.bincount(row, minlength=len(ids)) == 0
    base = float((labels[empty].sum() + labels.mean()) / (empty.sum() + 1)) if len(ids) else 0.0
    index = ExampleIndex(vocabulary, idf, ids[by_rank], labels, blocks, greatest, base)
    raw, cuts = [], np.searchsorted(row, np.arange(len(ids) + 1))
    for i in np.flatnonzero(~empty):
        own = slice(cuts[i], cuts[i + 1])
        best, cosine = index.nearest(place[own], weight[own], NEIGHBOURS + 1)
        other = best != i
        raw.append((index.vote(best[other][:NEIGHBOURS], cosine[other][:NEIGHBOURS]), labels[i]))
    if len({label for _, label in raw}) == 2:
        index.steps = isotonic(*map(np.array, zip(*raw)))
    return index


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pooled adjacent violators: points of the best rising map from score to probability."""
    groups: list[list[float]] = []
    for x, y in sorted(zip(score.tolist(), label.tolist())):
        groups.append([y, 1.0, x])
        while len(groups) > 1 and groups[-2][0] / groups[-2][1] >= groups[-1][0] / groups[-1][1]:
            y, n, x_sum = groups.pop()
            groups[-1] = [groups[-1][0] + y, groups[-1][1] + n, groups[-1][2] + x_sum]
    rates = np.array([(y + 0.5) / (n + 1) for y, n, _ in groups])
    return np.array([x / n for _, n, x in groups]), np.maximum.accumulate(rates)


def fit_examples(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Build the index from ``docs`` (id, text) and ``labels`` (id, label of 0 or 1).

    At most EXAMPLES labelled rows, those whose ids hash lowest, become examples; inverse
    document frequencies count all of ``docs``.
    """
    chosen = labels.where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(EXAMPLES)
    examples = stored(docs.select("id", "text").join(
        F.broadcast(chosen.select("id", F.col("label").cast("int").alias("label"))), "id"), "examples")
    vocabulary = choose_terms(examples)
    n, used = document_counts(docs, vocabulary)
    idf = np.log((1 + n) / (1 + used)) + 1

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, place, uses = known_terms(batch["text"], vocabulary)
            weight = unit_weights(row, place, uses, idf, batch.num_rows)
            cuts = np.searchsorted(row, np.arange(1, batch.num_rows))
            yield pa.record_batch([batch["id"], batch["label"], pa.array(np.split(place, cuts), pa.list_(pa.int64())),
                                   pa.array(np.split(weight, cuts), pa.list_(pa.float64()))],
                                  names=["id", "label", "place", "weight"])

    rows = examples.select("id", "text", "label").mapInArrow(
        weigh, f"id {docs.schema['id'].dataType.simpleString()}, label int, place array<bigint>, weight array<double>").collect()
    row = np.repeat(np.arange(len(rows)), [len(r.place) for r in rows])
    return build_index(vocabulary, idf, np.array([r.id for r in rows]), np.array([r.label for r in rows], float), row,
                       np.array([p for r in rows for p in r.place], np.int64),
                       np.array([w for r in rows for w in r.weight], float))


def toxicity(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text",
             carry: bool = False) -> DataFrame:
    """(id_col, score, evidence) for each row: ``score`` is the calibrated probability of label 1
    and ``evidence`` the nearest examples (id, label, cosine), nearest first.

    A text without any known term, an empty or a null one has no neighbours and gets the rate
    of such examples.  Other columns are ignored; with ``carry``, a struct ``row`` of all columns of
    ``docs`` follows, so that rows can be chosen by score without a join.
    """
    ids = docs.schema[id_col].dataType.simpleString()
    kind = pa.list_(pa.struct([("id", pa.int64() if index.ids.dtype.kind in "iu" else pa.string()), ("label", pa.int32()),
                               ("cosine", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[float, list]] = {}
        for batch in slices(batches):
            ident, text = (batch["row"].field(c) for c in (id_col, text_col)) if carry else (batch["id"], batch["text"])
            row, place, uses = known_terms(text, index.vocabulary)
            weight = unit_weights(row, place, uses, index.idf, batch.num_rows)
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            scores, evidence = np.full(batch.num_rows, index.base_rate), [[]] * batch.num_rows
            for i in np.unique(row):
                p, w = place[cuts[i]:cuts[i + 1]], weight[cuts[i]:cuts[i + 1]]
                key = p.tobytes() + w.tobytes()
                if key not in known:
                    if len(known) > 20_000:
                        known.clear()
                    best, cosine = index.nearest(p, w, NEIGHBOURS)
                    known[key] = (float(np.interp(index.vote(best, cosine), *index.steps)), [
                        {"id": e, "label": int(y), "cosine": c} for e, y, c in
                        zip(index.ids[best].tolist(), index.labels[best], cosine.tolist())])
                scores[i], evidence[i] = known[key]
            found = [ident, pa.array(scores), pa.array(evidence, kind), *([batch["row"]] if carry else [])]
            yield pa.record_batch(found, names=[id_col, "score", "evidence", *(["row"] if carry else [])])

    example = "bigint" if index.ids.dtype.kind in "iu" else "string"
    schema = f"`{id_col}` {ids}, score double, evidence array<struct<id: {example}, label: int, cosine: double>>"
    sent = [F.struct("*").alias("row")] if carry else [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    return docs.select(*sent).mapInArrow(
        score, schema + (f", row {docs.schema.simpleString()}" if carry else ""))
