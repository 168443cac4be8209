"""Document quality from word vectors and a small neural network.

Word vectors come from random indexing (Kanerva et al., 2000): every word has a fixed sparse
random index vector, and a word's vector is the sum of the index vectors around its uses in
the whole corpus.  A document is the mean of its words' vectors.  A two-layer network learns
quality from labelled documents; its temperature is then fitted on labelled rows that it did
not learn from, so that scores are probabilities.

A word is a run of capitals, of other letters, of digits or of symbols, so shouting, markup
and decoration are words with company of their own.  Words share a fixed number of buckets,
which bounds what is summed and broadcast at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shingles import mix, word_hashes
from shoplens.sources.scratch import stored

BUCKETS = 1 << 13
DIMENSIONS = 48
REACH = 2  # neighbours on either side that make a word's company
EXAMPLES = 20_000  # most labelled rows that the network learns from
HIDDEN = 32
EPOCHS = 60

_CLASSES = np.full(256, 4, np.uint8)
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
_CLASSES[[*range(97, 123), *range(128, 256)]] = 1
_CLASSES[65:91] = 2
_CLASSES[48:58] = 3


def buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word in order, and the number of words in each row."""
    words, counts = word_hashes(column, _CLASSES, fold=False)
    return (words % np.uint64(BUCKETS)).astype(np.int64), counts


def index_vectors() -> list[tuple[np.ndarray, np.ndarray]]:
    """By bucket, the two places of an index vector that are not 0, and their signs."""
    own = np.arange(BUCKETS, dtype=np.uint64)
    draws = [mix(own + np.uint64(1_000_003 * (i + 1))) for i in range(2)]
    return [((d % np.uint64(DIMENSIONS)).astype(np.int64), np.where(d >> np.uint64(63), 1.0, -1.0)) for d in draws]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all buckets, from every word of ``docs`` (text)."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMENSIONS)
        vectors = index_vectors()
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                word, counts = buckets(batch["text"].slice(i, 500))
                row = np.repeat(np.arange(len(counts)), counts)
                for step in range(1, REACH + 1):
                    near = row[step:] == row[:-step]
                    left, right = word[:-step][near], word[step:][near]
                    for a, b in ((left, right), (right, left)):
                        for place, sign in vectors:
                            total += np.bincount(a * DIMENSIONS + place[b], sign[b], len(total))
        rows = total.reshape(BUCKETS, DIMENSIONS)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array(list(rows[used]), pa.list_(pa.float64()))], names=["bucket", "sums"])

    rows = (docs.select("text").mapInArrow(gather, "bucket bigint, sums array<double>")
            .groupBy("bucket").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(DIMENSIONS)]).toArrow())
    total = np.zeros((BUCKETS, DIMENSIONS))
    if rows.num_rows:
        total[rows["bucket"].to_numpy()] = np.column_stack([rows[f"s{i}"].to_numpy() for i in range(DIMENSIONS)])
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each row, 0 for a row without words."""
    word, counts = buckets(column)
    out = np.zeros((len(counts), DIMENSIONS))
    ends = np.cumsum(counts)
    for i, (count, end) in enumerate(zip(counts.tolist(), ends.tolist())):
        if count > BUCKETS:
            out[i] = np.bincount(word[end - count:end], minlength=BUCKETS) @ vectors / count
        elif count:
            out[i] = vectors[word[end - count:end]].mean(axis=0)
    return out


@dataclass
class Network:
    """Standardised inputs, one hidden layer, one output and a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.scale @ self.first + self.first_bias)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((self.hidden(x) @ self.second + self.second_bias) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit on four fifths of the rows by Adam, and the temperature on the rest."""
    draw = np.random.default_rng(3)
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, draw.normal(0, x.shape[1]**-0.5, (x.shape[1], HIDDEN)),
                  np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1))
    order = draw.permutation(len(x))
    learn, hold = order[len(x) // 5:], order[:len(x) // 5]
    weights = [net.first, net.first_bias, net.second, net.second_bias]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        learn = draw.permutation(learn)
        for rows in np.array_split(learn, max(1, len(learn) // 128)):
            h, step = net.hidden(x[rows]), step + 1
            error = (net.probability(x[rows]) - y[rows]) / max(1, len(rows))
            back = np.outer(error, net.second) * (1 - h * h)
            slopes = [((x[rows] - net.centre) / net.scale).T @ back, back.sum(axis=0), h.T @ error, error.sum(keepdims=True)]
            for w, g, m, s in zip(weights, slopes, mean, square):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    if len(hold):
        def loss(temperature: float) -> float:
            net.temperature = temperature
            p = np.clip(net.probability(x[hold]), 1e-9, 1 - 1e-9)
            return -float(np.mean(y[hold] * np.log(p) + (1 - y[hold]) * np.log(1 - p)))
        net.temperature = min(np.geomspace(0.25, 8, 60).tolist(), key=loss)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network | float]:
    """Word vectors of all of ``docs`` (id, text), and the network fitted to ``labels`` (id,
    label of 0 or 1).  At most EXAMPLES labelled rows are learnt from, those whose ids hash
    lowest.  With fewer than 20 of them, or one label only, the mean label takes the network's place."""
    vectors = word_vectors(docs)
    chosen = labels.where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(EXAMPLES)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["label"], pa.array(list(pooled(batch["text"], vectors)), pa.list_(pa.float64()))],
                                  names=["label", "x"])

    rows = stored(docs.join(F.broadcast(chosen.select("id", F.col("label").cast("int").alias("label"))), "id")
                  .select("label", "text").mapInArrow(pool, "label int, x array<double>"), "pooled").toArrow()
    y = rows["label"].to_numpy().astype(float)
    if len(y) < 20 or len(set(y.tolist())) < 2:
        return vectors, float(y.mean()) if len(y) else 0.5
    return vectors, train(np.stack(rows["x"].to_numpy()), y)


def quality(docs: DataFrame, vectors: np.ndarray, net: Network | float, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """(id_col, score) for each row: the probability of label 1.  Empty and null texts are
    scored as texts without words.  Other columns are ignored."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [net.probability(pooled(batch["text"].slice(i, 500), vectors)) if isinstance(net, Network)
                     else np.full(min(500, batch.num_rows - i), net) for i in range(0, batch.num_rows, 500)]
            yield pa.record_batch([batch["id"], pa.array(np.concatenate([np.empty(0), *found]))], names=[id_col, "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
