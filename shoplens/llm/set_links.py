"""Exact similarity links inside candidate groups of texts.

A candidate group holds texts that may be alike.  ``group_links`` compares full shingle
sets within each group and returns a spanning forest of the exact links: at most one link
per text and group however many pairs are alike, and the same components as all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shingles import shingle_sets, slices

FILTER_WORDS = 1 << 18  # 64-bit words of a filter over ids: 16 million bits
COLUMNS_AT_ONCE = 4096  # shingles per block of the comparison matrix


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the least row it is connected to."""
    root = np.arange(len(linked))
    seen = np.zeros(len(linked), bool)
    for start in range(len(linked)):
        if seen[start]:
            continue
        seen[start], frontier = True, np.array([start])
        while len(frontier):
            root[frontier] = start
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & ~seen)
            seen[frontier] = True
    return root


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    sizes = [len(s) for s in sets]
    _, token, used = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = used[token] > 1  # a shingle of one set adds to no pair
    token, owner = token[shared], owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    fresh = np.concatenate([[True], token[1:] != token[:-1]])[:len(token)]
    column = np.cumsum(fresh) - 1
    total = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        i, j = np.searchsorted(column, [begin, begin + COLUMNS_AT_ONCE])
        block = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        block[owner[i:j], column[i:j] - begin] = 1
        total += block @ block.T
    return np.rint(total).astype(np.int64)


def exact_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix of 100 * intersection >= percent * union."""
    common = common_counts(sets)
    size = np.diag(common) * 0 + np.array([len(s) for s in sets])
    union = size[:, None] + size[None, :] - common
    return 100 * common >= percent * union


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold all rows of their keys, and where each key's rows begin and end, from
    batches sorted by the integer column ``key``.  Many small groups share a table."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        keys = table[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        last = int(cuts[-1]) if len(cuts) else 0
        held = table.slice(last)
        if last:
            yield table.slice(0, last).combine_chunks(), np.concatenate([[0], cuts])
    if held is not None and held.num_rows:
        yield held.combine_chunks(), np.array([0, held.num_rows])


def packed_sets(column: pa.BinaryArray) -> list[np.ndarray]:
    """The shingle sets packed in each row, without a copy."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return [data[a:b].view(np.uint64) for a, b in pairwise(offsets.tolist())]


def possible(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """``rows`` whose ``keys`` may be among those of ``wanted``: all that are, and few others.

    A Bloom filter of fixed size (FILTER_WORDS rows) goes to every task, so that the other rows need
    not be shuffled for a join.  A filter that has become full lets more rows through, and loses none."""
    place = F.pmod(F.xxhash64(*keys), F.lit(64 * FILTER_WORDS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = wanted.select(word.alias("filter_word"), mask.alias("mask")).groupBy("filter_word").agg(F.bit_or("mask").alias("filter_bits"))
    passed = rows.join(F.broadcast(bits), word == F.col("filter_word")).where(F.col("filter_bits").bitwiseAND(mask) != 0)
    return passed.select(*[rows[c] for c in rows.columns])


def group_links(groups: DataFrame, texts: DataFrame, percent: int, width: int = 5) -> DataFrame:
    """Links (a, b) between ids of one group whose shingle sets are alike.

    ``groups`` has (group, id) and ``texts`` (id, text); ids may be of any orderable type.
    A group must fit a task: its texts are compared together.
    """
    id_type = groups.schema["id"].dataType.simpleString()

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            packed = [s.tobytes() for s in shingle_sets(part["text"], width)]
            yield pa.record_batch([part["id"], part["groups"], pa.array(packed, pa.binary())], names=["id", "groups", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "group"):
            sets = packed_sets(table["shingles"].combine_chunks())
            child, parent = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for begin, end in pairwise(cuts.tolist()):
                root = forest(exact_links(sets[begin:end], percent))
                own = np.flatnonzero(root != np.arange(end - begin))
                child.append(begin + own)
                parent.append(begin + root[own])
            ids = table["id"].combine_chunks()
            yield pa.record_batch([ids.take(np.concatenate(x)) for x in (child, parent)], names=["a", "b"])

    members = groups.groupBy("id").agg(F.collect_list("group").alias("groups"))
    sets = texts.select("id", "text").join(members, "id").select("id", "groups", "text").mapInArrow(
        to_sets, f"id {id_type}, groups array<bigint>, shingles binary")
    dealt = sets.select(F.explode("groups").alias("group"), "id", "shingles").repartition("group")
    return dealt.sortWithinPartitions("group", "id").mapInArrow(compare, f"a {id_type}, b {id_type}")
