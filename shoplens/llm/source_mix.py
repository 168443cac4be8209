"""A mix of documents in which each source has its wanted share of the words.

Sources share a number of words by weight, and none gives more than a few times what it has.
Every document of a source should then appear the same, mostly fractional, number of times.
Pivotal rounding (Deville and Tille, "Unequal probability sampling without replacement through
a splitting method", 1998) makes the fractions whole: two documents pass words between them, in
a direction drawn so that neither gains on average, until one of them is in or out altogether.
The other goes on to the next document.  No words are lost on the way, where independent draws
would stray ever further from a source's target.

Documents are settled in groups of bounded size.  Each group leaves one of them open at most,
and these are settled in turn, as a tree, until a source has one.  That one is rounded, and if it
is a long one, others of the last group are swapped in or out to make up for it.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import spread
from shoplens.sources.scratch import stored

GROUP = 4096  # documents settled in one go
PARTS = 1 << 20  # parts of a word; whole numbers of them are passed on exactly


def targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """``sources`` (weight, source_size, ...) with ``target``, their shares of ``total`` by weight.

    A target stops at ``most`` times the source's size, and the others share what is left over."""
    full = F.col("source_size") * most
    share, n_full = 0.0, -1  # words for each unit of weight; sources at their limit
    while True:
        at_limit = full <= F.col("weight") * share
        row = sources.agg(F.count_if(at_limit).alias("n"), F.sum(F.when(at_limit, full)).alias("given"),
                          F.sum(F.when(~at_limit, F.col("weight"))).alias("weight")).first()
        if row.n == n_full or not row.weight:
            return sources.withColumn("target", F.least(full, F.col("weight") * share).cast("double"))
        share, n_full = (total - (row.given or 0)) / row.weight, row.n


def settle(size: list[int], part: list[int], draw: list[float]) -> tuple[list[int], int]:
    """Pass parts of words between documents until each has none or all of its ``size``, but for
    one at most; returns the new parts and the place of that one, or -1."""
    part, held = list(part), -1
    for i, chance in enumerate(draw):
        if held >= 0:
            rise = min(size[held] * PARTS - part[held], part[i])
            fall = min(part[held], size[i] * PARTS - part[i])
            moved = rise if chance * (rise + fall) < fall else -fall
            part[held] += moved
            part[i] -= moved
        held = next((at for at in (held, i) if at >= 0 and 0 < part[at] < size[at] * PARTS), -1)
    return part, held


def round_last(size: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Round all parts to none or all of ``size``, then change documents as long as that brings the sum nearer."""
    full = size * PARTS
    taken = 2 * part >= full
    short = part.sum() - full[taken].sum()
    while len(size):
        change = np.where(taken, -full, full)
        best = np.abs(short - change).argmin()
        if abs(short - change[best]) >= abs(short):
            break
        taken[best] = ~taken[best]
        short -= change[best]
    return np.where(taken, full, 0)


def round_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (source, id, size, part, node, nodes, ...) with ``part`` settled to none or all of the
    size; ``nodes`` is the number of groups of a source and ``node`` one of them."""
    def settle_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("id", "ascending")])
        name = repr([group[c][0].as_py() for c in ("source", "node", "nodes")])
        draw = np.random.default_rng(crc32(name.encode())).random(group.num_rows)
        part, _ = settle(group["size"].to_pylist(), group["part"].to_pylist(), draw.tolist())
        if group["nodes"][0].as_py() == 1:
            part = round_last(group["size"].to_numpy(), np.array(part))
        return group.set_column(group.column_names.index("part"), "part", pa.array(part, pa.int64()))

    is_open = "part > 0 AND part < size * {}".format(PARTS)
    settled = docs.where(f"NOT ({is_open})")
    rest = docs.where(is_open)
    while True:
        done = stored(spread(rest, "source", "node").groupBy("source", "node").applyInArrow(settle_group, docs.schema), "settled")
        settled = settled.union(done.where(f"NOT ({is_open})"))
        rest = done.where(is_open).withColumn("node", F.expr(f"node DIV {GROUP}")).withColumn(
            "nodes", F.expr(f"(nodes + {GROUP - 1}) DIV {GROUP}"))
        if rest.isEmpty():
            return settled


def mix(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        most: float = 3.0, budget: float = 1.0) -> DataFrame:
    """(id_col, size, source_size, target, taken, copies, source) for each row of ``docs``.

    ``weights`` (source, weight) names each source once; null is a source too, and one without
    a weight is left out of the mix.  Sources share ``budget`` times all words; ``target`` is what a
    document's source should give, at most ``most`` times the words it has.  ``copies`` says how
    often the mix takes the document and ``taken`` how many words that is; the same rows give
    the same mix.  A null or empty text has no words and adds none; a text counts as a whole
    however long it is; rows that repeat an id are documents of their own; an empty table
    gives an empty mix.  Further columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
                  .select("id", "source", words.alias("size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weight = weights.select(F.col("source").alias("named"), "weight")
    sizes = stored(sizes.join(weight, F.col("source").eqNullSafe(F.col("named")), "left").select(
        F.col("source").alias("named"), "source_size", "n_docs", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")), "sources")
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    shared = rows.join(targets(sizes, budget * total, most), F.col("source").eqNullSafe(F.col("named")))
    times = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    nodes = F.ceil(F.col("n_docs") / GROUP)
    dealt = shared.withColumn("times", times).select(
        "id", "source", "size", "source_size", "target", F.floor("times").alias("whole"),
        F.round((F.col("times") - F.floor("times")) * F.col("size") * PARTS).cast("long").alias("part"),
        F.pmod(F.xxhash64("id", "size"), nodes).alias("node"), nodes.alias("nodes"))
    copies = F.col("whole") + (F.col("part") > 0).cast("long")
    return round_copies(dealt).withColumn("copies", copies).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
