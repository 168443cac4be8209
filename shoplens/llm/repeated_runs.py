"""Runs of words that repeat inside longer lines or across line ends, found exactly.

A run is named by the hash of its words.  Hashing every run of a corpus would be costly, so
texts are first marked at places that their own words choose: of all successive short grams
in a run, the one of least hash (Schleimer et al., "Winnowing", 2003).  Equal runs choose equal
grams, so only runs around a gram that occurs twice need to be hashed, and no repeated run is
missed.  No two texts are compared with each other, however often a run occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.shingles import SPACED, mix, successive, word_hashes
from shoplens.sources.scratch import stored

RUN = 20  # words of the shortest run
GRAM = 8  # words of the grams that mark texts
ROWS_AT_ONCE = 500


def word_places(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every word in order: its line, its first character and the one after its last, each
    counted from the start of its row."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate([[False], SPACED[data] > 0, [False]])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = np.flatnonzero(np.diff(offsets))
    begins[offsets[filled]] = inside[1:-1][offsets[filled]]
    ends[offsets[filled + 1] - 1] = inside[1:-1][offsets[filled + 1] - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    start = offsets[np.searchsorted(offsets, first, "right") - 1]
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return lines[first] - lines[start], characters[first] - characters[start], characters[last + 1] - characters[start]


def chosen_grams(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chosen grams begin, and their hashes: the least one of every run within a row."""
    runs = max(0, len(words) - RUN + 1)
    grams = successive(words, GRAM)
    least, step = grams[:runs].copy(), np.zeros(runs, np.int64)
    for i in range(1, RUN - GRAM + 1):
        less = grams[i:i + runs] < least
        step[less] = i
        np.minimum(least, grams[i:i + runs], out=least)
    at = np.unique((np.arange(runs) + step)[row[:runs] == row[len(row) - runs:]])
    return at, grams[at]


def apart(at: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which of a text's runs to keep so that no run overlaps an equal one before it."""
    order = np.lexsort((at, names))
    near = (names[order][1:] == names[order][:-1]) & (np.diff(at[order]) < RUN)
    keep = np.ones(len(at), bool)
    if near.any():
        last: dict[int, int] = {}
        for i in np.flatnonzero(np.isin(names, names[order][1:][near])):
            keep[i] = at[i] - last.get(int(names[i]), -RUN) >= RUN
            if keep[i]:
                last[int(names[i])] = int(at[i])
    return keep


def marks(docs: DataFrame) -> DataFrame:
    """(gram, doc, line, place): the chosen grams of each text of ``docs`` (doc, text)."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                words, counts = word_hashes(part["text"])
                row = np.repeat(np.arange(len(counts)), counts)
                at, grams = chosen_grams(words, row)
                line, place = word_places(part["text"])[0][at], at - (np.cumsum(counts) - counts)[row[at]]
                yield pa.record_batch([pa.array(grams.view(np.int64)), part["doc"].take(pa.array(row[at])), pa.array(line, pa.int32()),
                                       pa.array(place, pa.int32())], names=["gram", "doc", "line", "place"])

    return docs.mapInArrow(mark, f"gram bigint, doc {docs.schema['doc'].dataType.simpleString()}, line int, place int")


def named_runs(docs: DataFrame) -> DataFrame:
    """(name, more, doc, place, line, begin, end): the runs of ``docs`` (doc, text, places, gone) that hold
    a gram at one of ``places`` and no word of the lines ``gone``; ``name`` and ``more`` are 128 bits."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                words, counts = word_hashes(part["text"])
                line, begin, end = word_places(part["text"])
                names, more = successive(words, RUN), successive(mix(words + np.uint64(1)), RUN)
                found, rows, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.cumsum(counts) - counts
                for j, (start, count) in enumerate(zip(starts.tolist(), counts.tolist())):
                    wanted = np.zeros(max(0, count - RUN + 1), bool)
                    places = np.array(part["places"][j].as_py())
                    for step in range(RUN - GRAM + 1):
                        at = places - step
                        wanted[at[(at >= 0) & (at < len(wanted))]] = True
                    out = np.concatenate([[0], np.cumsum(np.isin(line[start:start + count], part["gone"][j].as_py() or []))])
                    at = np.flatnonzero(wanted & (out[RUN:] == out[:-RUN])[:len(wanted)]) if len(wanted) else found[0]
                    at = at[apart(at, names[start + at])]
                    found.append(start + at)
                    rows.append(np.full(len(at), j))
                at, row = np.concatenate(found), np.concatenate(rows)
                yield pa.record_batch([
                    pa.array(names[at].view(np.int64)), pa.array(more[at].view(np.int64)), part["doc"].take(pa.array(row)),
                    *(pa.array(x, pa.int32()) for x in (at - starts[row], line[at], begin[at], end[at + RUN - 1]))],
                    names=["name", "more", "doc", "place", "line", "begin", "end"])

    return docs.mapInArrow(name, f"name bigint, more bigint, doc {docs.schema['doc'].dataType.simpleString()}, "
                                 "place int, line int, begin int, end int")


def repeated_runs(docs: DataFrame, gone: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of a run of RUN words or more that occurs more than once: (id_col, line,
    begin, end, passage_doc, passage_line, kept).

    ``begin`` and ``end`` count the characters of the text from 0, ``end`` is the first one after the
    run, and ``line`` the line it begins in.  ``passage_doc`` and ``passage_line`` name the first
    occurrence, which alone is ``kept``.  A run that continues copies of several texts has a row for
    each, and these may overlap.  The lines in ``gone`` (id_col, line) count as removed.  White space and
    the case of A-Z make no difference.  Rows without an id are left out, and rows that repeat one
    count as one.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    gone = gone.select(F.col(id_col).alias("doc"), "line").distinct()
    grams = stored(marks(texts).join(gone, ["doc", "line"], "left_anti").select("gram", "doc", "place"), "grams")
    # Written first, so that the join can spread a gram that very many texts hold.
    shared = stored(grams.groupBy("gram").agg(F.count("*").alias("uses")).where("uses > 1").select("gram"), "shared")
    places = grams.join(shared, "gram").groupBy("doc").agg(F.collect_list("place").alias("places"))
    about = places.join(gone.groupBy("doc").agg(F.collect_list("line").alias("gone")), "doc", "left")
    runs = stored(named_runs(texts.join(about, "doc").select("doc", "text", "places", "gone")), "runs")
    at = F.struct("doc", "place", "line")
    first = stored(runs.groupBy("name", "more").agg(F.min(at).alias("first"), F.max(at).alias("last"))
                   .where("first <> last").drop("last"), "first")
    copies = runs.join(first, ["name", "more"]).drop("name", "more").distinct()
    # Successive runs with successive first occurrences are one longer run.
    order = Window.partitionBy("doc").orderBy("place")
    before = F.lag(F.struct(F.col("first.doc"), F.col("first.place") + 1, F.col("place") + 1)).over(order)
    follows = before == F.struct(F.col("first.doc"), F.col("first.place"), F.col("place"))
    whole = copies.withColumn("fresh", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("fresh").over(order))
    return whole.groupBy("doc", "run").agg(
        F.min("line").alias("line"), F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("first").alias("first"),
        F.min("place").alias("place")).select(
        F.col("doc").alias(id_col), "line", "begin", "end", F.col("first.doc").alias("passage_doc"),
        F.col("first.line").alias("passage_line"),
        ((F.col("first.doc") == F.col("doc")) & (F.col("first.place") == F.col("place"))).alias("kept"))
