"""Exact top-k inner products, pruned by vector length and partial sums.

Queries and candidates meet in blocks: every block of queries sees every block of
candidates once.  Inside a block pair candidates are taken by descending length.  Vectors
are rotated onto the principal axes of the candidates, so that the first few components
hold most of each product; by the Cauchy-Schwarz inequality the rest adds at most the
product of the residual lengths.  Candidates whose bound is under a query's k-th best score
are skipped, and a query ends when the length of all that follow can't reach it.  Survivors
are scored on the original integer components, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16384
STEP = 1024  # candidates scored at once
SLACK = 1e-9  # relative rounding allowance of the floating-point bounds


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of integers, short vectors filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, from their summed second moments (width x width)."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch["vector"], width).astype(float)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(range(width), pa.int32()), pa.array(list(total))], names=["i", "sums"])

    sums = (vectors.select("vector").mapInArrow(moments, "i int, sums array<double>")
            .select("i", F.posexplode("sums").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect())
    total = np.zeros((width, width))
    for row in sums:
        total[row.i, row.j] = row.x
    return np.linalg.svd(total)[0]


def best(query: np.ndarray, score: np.ndarray, ident: np.ndarray, k: int) -> np.ndarray:
    """Indices of each query's ``k`` best entries, ties to the lesser id."""
    order = np.lexsort((ident, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, axes: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, id, score) of the ``k`` best candidates of each query but itself."""
    length = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.argsort(-length, kind="stable")
    vectors, ids, length = vectors[order], ids[order], length[order]
    head = max(1, len(axes) // 4)
    q, c = queries @ axes, vectors @ axes
    q_length = np.linalg.norm(queries.astype(float), axis=1)
    q_rest, c_rest = np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(c[:, head:], axis=1)
    top = (np.empty(0, np.int64), np.empty(0, ids.dtype), np.empty(0, np.int64))
    worst = np.full(len(queries), -np.inf)  # each query's k-th best so far
    for begin in range(0, len(ids), STEP):
        part = slice(begin, begin + STEP)
        live = np.flatnonzero(q_length * length[begin] * (1 + SLACK) >= worst)
        if not len(live):
            break
        bound = q[live, :head] @ c[part, :head].T + q_rest[live, None] * c_rest[None, part]
        near = bound + SLACK * (1 + q_length[live, None] * length[None, part]) >= worst[live, None]
        near &= query_ids[live, None] != ids[None, part]
        i, j = np.nonzero(near)
        i, j = live[i], j + begin
        score = np.empty(len(i), np.int64)
        for at in range(0, len(i), 1 << 16):
            score[at:at + (1 << 16)] = np.einsum("ij,ij->i", queries[i[at:at + (1 << 16)]], vectors[j[at:at + (1 << 16)]])
        good = score >= worst[i]
        top = tuple(np.concatenate(x) for x in zip(top, (i[good], ids[j[good]], score[good])))
        keep = best(top[0], top[2], top[1], k)
        top = tuple(x[keep] for x in top)
        full = np.bincount(top[0], minlength=len(queries)) >= k
        last = np.searchsorted(top[0], np.arange(len(queries)), "right") - 1
        worst[full] = top[2][last[full]]
    return top


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` candidates of highest inner product.

    Both frames have (id, vector) with ids of one integer type and integer components.  Equal
    scores go to the lesser id, and a query is never its own candidate.  Null vectors and
    vectors that hold a null take no part; of vectors of unequal size the missing components
    are zero.  Further columns are ignored.
    """
    whole = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    queries = queries.select("id", F.col("vector").cast("array<bigint>").alias("vector")).where(whole)
    candidates = candidates.select("id", F.col("vector").cast("array<bigint>").alias("vector")).where(whole)
    n, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, query_width or 1)
    axes = principal_axes(candidates, width)
    rows, columns = max(1, -(-n_queries // QUERY_BLOCK)), max(1, -(-n // CANDIDATE_BLOCK))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if left.num_rows and right.num_rows:
            ids = left["id"].to_numpy()
            found = search(matrix(left["vector"], width), ids, matrix(right["vector"], width),
                           right["id"].to_numpy(), axes, k)
            found = (ids[found[0]], *found[1:])
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "id", "score"])

    found = (dealt(queries, "r", rows, "c", columns).groupBy("r", "c")
             .cogroup(dealt(candidates, "c", columns, "r", rows).groupBy("r", "c"))
             .applyInArrow(compare, "query_id bigint, id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
