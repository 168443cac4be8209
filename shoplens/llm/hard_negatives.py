"""Hard negatives for contrastive training: rows of another label that score close to a positive.

An anchor's positives are its nearest rows of the same label, by inner product.  Each positive
opens a window of scores somewhat below its own, and the best rows of other labels in that window
are its negatives.  Both searches are threshold joins after Anastasiu and Karypis, "L2AP: Fast
cosine similarity search with prefix L-2 norm bounds" (2014):

* Every row leaves out of the index its leading dimensions, as long as their length times that of
  the anchors can't reach any threshold.
* The indexed rest gives partial scores.  Rows that the left-out dimensions can't lift to a
  threshold are dropped, and the others are completed.
* A window's threshold starts near its top and falls until the window is full or ends.

A first pass over one row in 64 finds how deep each window must go; the pass over all rows starts
from there, so each block of rows returns few of its own.  Anchors and rows meet in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import spread
from shoplens.llm.top_products import best, matrix
from shoplens.sources.scratch import stored

ANCHOR_BLOCK = 32768
ROW_BLOCK = 16384
ANCHORS_AT_ONCE = 64
PANEL = 8  # dimensions indexed or left out together
TRIAL = 64  # one row in so many is searched first
FIRST_DEPTH = 1 / 16  # share of a window that its first threshold covers
SLACK = 1e-9  # relative rounding allowance of the floating-point bounds


def lengths_before(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The length of each vector's leading dimensions up to every cut."""
    squares = np.cumsum(vectors.astype(float) ** 2, axis=1)
    return np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), squares], axis=1)[:, cuts])


def threshold_join(queries: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all ``rows`` whose product with some query reaches that query's ``least``, and
    the products of these rows with every query."""
    width = rows.shape[1]
    cuts = np.append(np.arange(0, width, PANEL), width)
    panels = list(zip(cuts[:-1], cuts[1:]))
    q_length, length = lengths_before(queries, cuts), lengths_before(rows, cuts)
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = (least[:, None] / q_length).min(axis=0) * (1 - SLACK)
    out = np.maximum((length < reach).sum(axis=1) - 1, 0)  # panels that each row leaves out
    order = np.argsort(out, kind="stable")
    order = order[:np.searchsorted(out[order], len(panels))]
    out, kept = out[order], rows[order].astype(float)
    left, score = queries.astype(float), np.zeros((len(queries), len(order)))
    for at in reversed(range(len(panels))):
        n, dims = np.searchsorted(out, at, "right"), slice(*panels[at])
        score[:, :n] += left[:, dims] @ kept[:n, dims].T
    rest = q_length[:, out] * length[order, out]
    live = np.flatnonzero((score + rest + SLACK * (1 + np.abs(score) + rest) >= least[:, None]).any(axis=0))
    if not len(live):
        return order[live], np.empty((len(queries), 0), np.int64)
    if float(np.abs(queries).max()) * float(np.abs(rows).max()) * width >= 2**53:  # too large for exact floats
        return order[live], queries @ rows[order[live]].T
    out, kept, score = out[live], kept[live], score[:, live]
    for at, dims in enumerate(panels):
        n = np.searchsorted(out, at, "right")
        score[:, n:] += left[:, slice(*dims)] @ kept[n:, slice(*dims)].T
    return order[live], np.rint(score).astype(np.int64)


def fill_windows(anchors: dict[str, np.ndarray], windows: dict[str, np.ndarray], rows: dict[str, np.ndarray], same: bool,
                 k: int, depth: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(window, row, score) of the ``k`` best rows in each window.

    ``anchors`` and ``rows`` have id, label and vector; ``windows`` have the place of their anchor
    (ascending), low and high.  Rows have the anchor's label if ``same``, and another one if not."""
    longest = np.linalg.norm(rows["vector"].astype(float), axis=1).max()
    bound = np.ceil(np.linalg.norm(anchors["vector"].astype(float), axis=1) * longest * (1 + SLACK)) + 1
    for begin in range(0, len(anchors["id"]), ANCHORS_AT_ONCE):
        live = np.arange(*np.searchsorted(windows["anchor"], [begin, begin + ANCHORS_AT_ONCE]))
        share = depth
        while len(live):
            owner = windows["anchor"][live]
            low, high = np.maximum(windows["low"][live], -bound[owner]), np.minimum(windows["high"][live], bound[owner])
            least = np.where(share < 1, high - share * (high - low), low)
            own, first, place = np.unique(owner, return_index=True, return_inverse=True)
            found, score = threshold_join(anchors["vector"][own], np.minimum.reduceat(least, first), rows["vector"])
            fits = (anchors["label"][own, None] == rows["label"][found]) == same
            fits &= anchors["id"][own, None] != rows["id"][found]
            score = score[place]
            window, column = np.nonzero(fits[place] & (score >= least[:, None]) & (score <= high[:, None]))
            full = (np.bincount(window, minlength=len(live)) >= k) | (share >= 1)
            done = full[window]
            window, column = window[done], column[done]
            score = score[window, column]
            top = best(window, score, rows["id"][found[column]], k)
            yield live[window[top]], found[column[top]], score[top]
            live, share = live[~full], 2 * share


def best_in_windows(anchors: DataFrame, rows: DataFrame, width: int, same: bool, k: int) -> DataFrame:
    """(anchor_id, slot, rank, id, score) of the ``k`` best rows in each window of ``anchors`` (id,
    label, vector, windows), where ``windows`` holds (slot, low, high)."""
    def columns(table: pa.Table) -> dict[str, np.ndarray]:
        return {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(), "vector": matrix(table["vector"], width)}

    def joined(anchors: DataFrame, rows: DataFrame, depth: float) -> DataFrame:
        n_anchors, n_rows = anchors.count(), rows.count()
        left, right = max(1, -(-n_anchors // ANCHOR_BLOCK)), max(1, -(-n_rows // ROW_BLOCK))

        def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> GroupedData:
            copies = df.withColumn(own, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(own_blocks))).withColumn(
                other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))
            return spread(copies, "r", "c").groupBy("r", "c")

        def compare(some: pa.Table, others: pa.Table) -> pa.Table:
            found = [(np.empty(0, np.int64),) * 4]
            if some.num_rows and others.num_rows:
                listed = some["windows"].combine_chunks()
                flat = listed.flatten()
                anchor = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
                windows = {"anchor": anchor, **{c: flat.field(c).to_numpy() for c in ("slot", "low", "high")}}
                a, b = columns(some), columns(others)
                found += [(a["id"][anchor[window]], windows["slot"][window], b["id"][row], score)
                          for window, row, score in fill_windows(a, windows, b, same, k, depth)]
            return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], names=["anchor_id", "slot", "id", "score"])

        found = (dealt(anchors, "r", left, "c", right).cogroup(dealt(rows, "c", right, "r", left))
                 .applyInArrow(compare, "anchor_id bigint, slot bigint, id bigint, score bigint"))
        rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    trial = joined(anchors, rows.where(F.pmod(F.xxhash64("id"), F.lit(TRIAL)) == 0), FIRST_DEPTH)
    # The k-th best of some rows is a score that the k-th best of all rows reaches too.
    reached = trial.where(F.col("rank") == k).groupBy(F.col("anchor_id").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("reached"))
    raised = F.transform("windows", lambda w: F.struct(
        w.slot.alias("slot"), F.greatest(w.low, F.col("reached")[w.slot]).alias("low"), w.high.alias("high")))
    anchors = stored(anchors.join(reached, "id", "left").select("id", "label", "vector", raised.alias("windows")), "anchors")
    return joined(anchors, rows, 1.0)


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both frames have (id, label, vector) with integer ids, labels and components.  Scores are inner
    products; equal ones go to the lesser id.  Each anchor has its ``positives`` best rows of the
    same label, and each of these the ``negatives`` best rows of other labels that score between
    ``low`` and ``high`` hundredths of the positive, or all if there are fewer.  A positive of
    negative score has no such row.  A row never meets its own id.

    Rows with a null id, label, vector or component take no part; of vectors of unequal size the
    missing components are zero.  An anchor's id counts once, by its least label and vector, while
    other rows that repeat an id count each.  Empty tables give no rows; further columns are ignored.
    """
    whole = "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"

    def taking_part(df: DataFrame) -> DataFrame:
        return df.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                         F.col("vector").cast("array<bigint>").alias("vector")).where(whole)

    rows = stored(taking_part(rows), "rows")
    anchors = taking_part(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("slot"), F.lit(-2**62).alias("low"), F.lit(2**62).alias("high")))
    anchors = stored(anchors.withColumn("windows", everything), "anchors")
    width = max(1, *(df.agg(F.max(F.size("vector"))).first()[0] or 1 for df in (rows, anchors)))
    near = stored(best_in_windows(anchors, rows, width, True, positives).select(
        "anchor_id", F.col("rank").cast("long").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    exact = score.cast("decimal(20,0)")
    window = F.struct("slot", F.ceil(exact * low / 100).cast("long").alias("low"), F.floor(exact * high / 100).cast("long").alias("high"))
    opened = near.where(score >= 0).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = best_in_windows(anchors.drop("windows").join(opened, "id"), rows, width, False, negatives)
    return found.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
