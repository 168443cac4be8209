"""Benchmark passages in documents, by a prefix-filtered join of word windows.

Every run of ``window`` successive words of a benchmark item is looked for in all
documents.  A document can only hold a window if it holds the window's rarest word, so
windows are ordered by the corpus counts of their words and only the rarest one, the
necessary prefix for full containment, is joined with the words of the documents.  The
position of that word fixes where the window would begin; length and position bounds and
then a comparison of the whole window decide.

Document texts stay where they are read: windows are broadcast in blocks of bounded size,
and only found windows are shuffled.  Built from DataFrame functions alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.scratch import stored

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all but digits, letters and what lies beyond ASCII
BLOCK_WINDOWS = 50_000  # windows broadcast at once; about 10 MB
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text with A-Z as a-z; none for null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN), ""),
                      F.array().cast("array<string>"))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(phrase, items): the distinct windows of ``items`` (id, text) and who has them."""
    size = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), size - (window - 1)))
    return (items.select("id", words(F.col("text")).alias("words")).where(size > 0)
            .select("id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("id").alias("items")))


def anchored(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each window its rarest word in ``docs`` (words) and that word's place."""
    placed = windows.select("phrase", F.posexplode("phrase").alias("place", "word"))
    vocabulary = placed.select("word").distinct()
    counts = (docs.select(F.explode_outer("words").alias("word")).join(F.broadcast(vocabulary), "word")
              .groupBy("word").agg(F.count("*").alias("uses")))
    # A window with a word that no document uses can't occur: inner join, then a full count.
    rarest = (placed.join(counts, "word").groupBy("phrase")
              .agg(F.min(F.struct("uses", "word", "place")).alias("rarest"), F.count("*").alias("known"))
              .where(F.col("known") == F.size("phrase")))
    return windows.join(rarest, "phrase").select("phrase", "items", "rarest.word", "rarest.place")


def occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(id, start, length, items) for each place in ``docs`` (id, words) where a window stands."""
    # The outer form keeps the optimizer from splitting each text once more to test for words.
    tokens = docs.select("id", "words", F.posexplode_outer("words").alias("at", "word"))
    start, length = F.col("at") - F.col("place"), F.size("phrase")
    return (tokens.join(F.broadcast(windows), "word")
            .where((start >= 0) & (start + length <= F.size("words")))
            .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("phrase"))
            .select("id", start.alias("start"), length.alias("length"), "items"))


def covered(spans: Column) -> Column:
    """Number of positions inside any of the (start, length) spans."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (state["total"] + end - F.greatest(state["end"], span["start"])).alias("total"))

    return F.aggregate(F.array_sort(spans), zero, add)["total"]


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Per document: (id_col, n_words, n_hit, items, spans).

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` lists the ids of
    the items whose windows occur and ``spans`` the places.  An item with fewer words than
    ``window`` is one window.  Null texts have no words.  An item without an id marks words but
    is not listed; items that repeat an id count as one.  Rows of documents that repeat an id
    share their hits, and rows without one keep theirs under the null id.
    """
    docs = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    items = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    windows = stored(item_windows(items, window), "windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    block = F.pmod(F.xxhash64("phrase"), F.lit(blocks))
    found = reduce(DataFrame.union, [
        occurrences(docs, stored(anchored(windows.where(block == b), docs), "anchors")) for b in range(blocks)])
    hits = found.groupBy("id").agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                                   F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    sizes = docs.select("id", F.size("words").cast("long").alias("n_words"))
    return sizes.alias("d").join(hits.alias("h"), F.col("d.id").eqNullSafe(F.col("h.id")), "left").select(
        F.col("d.id").alias(id_col), "n_words",
        F.coalesce(covered(F.col("spans")), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
        F.coalesce("spans", F.array().cast(hits.schema["spans"].dataType)).alias("spans"))
