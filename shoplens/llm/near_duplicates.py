"""Near-duplicate documents by a chosen-path similarity join.

Documents are branched by minwise tokens of their word shingles (Christiani and Pagh, "Set
similarity search beyond MinHash", 2017).  At each level of a tree a document moves to the
node named by its next token, so documents that share a fraction s of their shingles stay
together with probability s.  A node that is small enough is compared exhaustively; larger
ones branch again.  Independent trees repeat this: with ten trees, a pair at the threshold
of 0.85 that needs three levels is missed once in ten thousand times, one that needs a
single level practically never.

Equal sets are collapsed before the search, so a text copied a million times costs one
member of a node, and signatures narrow each node before full sets are fetched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.set_links import forest, group_links, possible, whole_groups
from shoplens.llm.shingles import MinHash, set_digest, shingle_sets, slices
from shoplens.operators.components import connected_components
from shoplens.sources.scratch import stored

TREES = 10
DEPTH = 6
NODE_SIZE = 1000


def signatures(docs: DataFrame, trees: int = TREES, depth: int = DEPTH, width: int = 5) -> DataFrame:
    """(id, n_shingles, digest, tokens) of each row of ``docs`` (id, text); the last two are
    null for a text without words."""
    id_type = docs.schema["id"].dataType.simpleString()
    hashes = MinHash(trees * depth)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"], width))
            yield pa.record_batch([
                batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([hashes.signature(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
            ], names=["id", "n_shingles", "digest", "tokens"])

    return docs.select("id", "text").mapInArrow(
        sign, f"id {id_type}, n_shingles bigint, digest binary, tokens array<int>")


def nodes(sets: DataFrame, trees: int = TREES, depth: int = DEPTH, size: int = NODE_SIZE) -> DataFrame:
    """Leaves of the trees: (node, id) for every node of two to ``size`` distinct sets.

    A node still larger after ``depth`` levels is cut into blocks of half that size, and each
    pair of blocks becomes a leaf, so that no pair of its members goes uncompared.
    """
    rows = sets.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")).select(
        "id", F.slice("tokens", F.col("tree") * depth + 1, depth).alias("path"), F.col("tree").cast("long").alias("node"))
    leaves = None
    for level in range(depth):
        rows = rows.withColumn("node", F.xxhash64("node", F.col("path")[level]))
        counts = rows.groupBy("node").agg(F.count("*").alias("members")).where("members > 1")
        # Written once for each level: the next one reads the large nodes alone.
        rows = stored(rows.join(counts, "node"), "nodes")
        leaf = rows.where(F.col("members") <= size).select("node", "id")
        leaves = leaf if leaves is None else leaves.union(leaf)
        rows = rows.where(F.col("members") > size)
        if rows.isEmpty():
            return leaves
        rows = rows.drop("members") if level < depth - 1 else rows
    return leaves.union(paired_blocks(rows, size))


def paired_blocks(rows: DataFrame, size: int) -> DataFrame:
    """(node, id): groups of (node, id, members) that are too large to compare at once, as pairs
    of blocks of about half of ``size`` each, so that every two members still meet."""
    blocks = F.ceil(F.col("members") * 2 / size).cast("long")
    own = F.pmod(F.xxhash64("id"), blocks)
    pairs = rows.select("node", "id", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    return pairs.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id")


def group_name(ids: list) -> int:
    """A 64-bit name for a group of ids, the same whichever tree finds the group."""
    return int.from_bytes(hashlib.blake2b(repr(ids).encode(), digest_size=8).digest(), "little", signed=True)


def likely_groups(leaves: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(group, id): members of a node that their signatures connect at well under the
    threshold.  A group that several trees find is returned once."""
    id_type = sets.schema["id"].dataType.simpleString()
    share = percent / 100

    def alike(tokens: np.ndarray, size: np.ndarray) -> np.ndarray:
        # Six standard deviations of the estimate under the threshold.
        least = tokens.shape[1] * share - 6 * np.sqrt(tokens.shape[1] * share * (1 - share))
        near = np.empty((len(size), len(size)), bool)
        columns = np.ascontiguousarray(tokens.T)
        for i in range(0, len(size), 64):
            equal = np.zeros((min(64, len(size) - i), len(size)), np.uint8)
            for column in columns:
                equal += column[i:i + 64, None] == column
            near[i:i + 64] = equal >= least
        return near & (100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size))

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "node"):
            size = table["n_shingles"].to_numpy()
            tokens = table["tokens"].combine_chunks().flatten().to_numpy().reshape(len(size), -1)
            names, members = [], []
            for begin, end in pairwise(cuts.tolist()):
                near = alike(tokens[begin:end], size[begin:end])
                linked = np.flatnonzero(near.sum(axis=0) > 1)
                root = linked[forest(near[np.ix_(linked, linked)])]
                for first in np.unique(root):
                    own = begin + linked[root == first]
                    names += [group_name(table["id"].take(own).to_pylist())] * len(own)
                    members.append(own)
            if members:
                ids = table["id"].take(np.concatenate(members)).combine_chunks()
                yield pa.record_batch([pa.array(names, pa.int64()), ids], names=["group", "id"])

    rows = leaves.join(sets.select("id", "n_shingles", "tokens"), "id")
    return (rows.repartition("node").sortWithinPartitions("node", "id")
            .mapInArrow(narrow, f"group bigint, id {id_type}").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    width: int = 5) -> DataFrame:
    """Classes of near-duplicate texts: (id_col, n_shingles, component_id, kept).

    Two texts are linked if they share ``percent`` hundredths of the union of their distinct
    shingles; ``component_id`` is the least id reachable over links and ``kept`` marks it.
    Texts that are null or hold no words have an empty set and are linked with nothing.
    Rows without an id are left out; rows that repeat an id each return a row, and links of
    any of them count for all.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    signed = stored(signatures(docs, width=width), "signatures")
    sets = stored(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("id", "n_shingles", "tokens")).alias("first")).select("digest", "first.*"), "sets")
    groups = stored(likely_groups(nodes(sets), sets, percent), "groups")
    links = group_links(groups, possible(docs, groups, "id"), percent, width)
    copies = signed.join(sets.select("digest", F.col("id").alias("first")), "digest").where("id <> first")
    component = connected_components(links.select("a", "b").union(copies.select("id", "first")))
    found = signed.select("id", "n_shingles").join(component, "id", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles",
                        F.coalesce("component", "id").alias("component_id"),
                        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))
