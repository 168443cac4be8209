"""Stretches of text that repeat a phrase over and over.

A run is a stretch of words with smallest period q that no neighbouring word extends.  On the
diagonal of lag q of the table that compares a text's words with each other, a run is an
unbroken row of matches.  The operator follows such diagonals: a word's earlier occurrence
lengthens the match of its lag, and a diagonal that ends long enough is a run.

A frequent word has very many earlier occurrences, yet few can lie on a run's diagonal.  So
occurrences are looked up by context: for lags over k/2 and up to k, by the k words from the
place on.  Inside a run of at least three periods such a context can't recur sooner than after
a whole period, so its last occurrence alone names the diagonal.  Contexts that occur once are
not followed to the next width, and the work grows as n log n with the length n of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shingles import mix, word_hashes

LEAST_WORDS = 6
LEAST_PERIODS = 4  # three at least, see above
ROWS_AT_ONCE = 256


def names_of(values: np.ndarray) -> np.ndarray:
    """A small integer for each value that occurs more than once, -1 for the others."""
    _, name, uses = np.unique(values, return_inverse=True, return_counts=True)
    return np.where(uses[name] > 1, name, -1)


def diagonal_matches(place: np.ndarray, name: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first place, last place, lag) of unbroken matches on the diagonals of lags over half of
    ``width`` and up to it, from the ascending places of contexts of that width."""
    order = np.argsort(name, kind="stable")
    at, kind = place[order], name[order]
    lag = np.where(kind[1:] == kind[:-1], at[1:] - at[:-1], 0)
    own = (2 * lag > width) & (lag <= width)
    at, lag = at[1:][own], lag[own]
    order = np.argsort(at)
    at, lag = at[order], lag[order]
    ends = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0))
    first = np.concatenate([[0], ends + 1])[:len(at)]
    last = np.concatenate([ends, [len(at) - 1]])[:len(at)]
    return at[first], at[last], lag[first]


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, by start, then period."""
    if least_periods < 3:
        raise ValueError("least_periods must be 3 or more")
    found, width = [np.empty((0, 3), np.int64)], 1
    name = names_of(words)
    place = np.flatnonzero(name >= 0)
    while len(place):
        first, last, lag = diagonal_matches(place, name[place], width)
        length = last + width - (first - lag)
        long = length >= np.maximum(least_words, least_periods * lag)
        found.append(np.stack([first - lag, length, lag], axis=1)[long])
        # A context of twice the width is a pair of these.
        place = place[place + width < len(words)]
        place = place[name[place + width] >= 0]
        pair = names_of(name[place] * len(words) + name[place + width])
        place, pair = place[pair >= 0], pair[pair >= 0]
        name = np.full(len(words), -1)
        name[place] = pair
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` words lies in a run after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> DataFrame:
    """(id_col, runs, collapsed) for each row of ``docs``.

    ``runs`` holds (start, length, period), counted in words from 0, of every run of at least
    ``least_words`` words and ``least_periods`` periods.  ``collapsed`` is the text with each run
    cut to its first period, words joined by one space.  Words are parted by ASCII white space
    and compared exactly.  A null or empty text has no runs and collapses to an empty one; texts
    of any length are taken whole; rows that repeat an id each return a row; an empty table
    returns none.  Further columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                words, counts = word_hashes(part["text"], fold=False)
                ends = np.cumsum(counts)
                owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
                runs = find_runs(words ^ mix(owner), least_words, least_periods)  # a word of two texts is two words
                drop = repeated_words(runs, len(words))
                text = np.searchsorted(ends, runs[:, 0], "right")
                runs[:, 0] -= (ends - counts)[text]
                cuts = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
                collapsed = []
                for row, (value, end, count) in enumerate(zip(part["text"].cast(pa.large_binary()), ends.tolist(), counts.tolist())):
                    found = (value.as_py() or b"").split()
                    if cuts[row] < cuts[row + 1]:
                        found = [found[at] for at in np.flatnonzero(~drop[end - count:end]).tolist()]
                    collapsed.append(b" ".join(found))
                listed = pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(runs[:, c])) for c in range(3)], fields=list(kind.value_type)))
                yield pa.record_batch([part["id"], listed, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                      names=[id_col, "runs", "collapsed"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, "
                "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
