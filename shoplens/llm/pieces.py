"""Token ids of texts by a SentencePiece model, and texts from token ids.

Long texts are cut into chunks, which the cluster works on side by side: a first pass finds
how pieces can cross the edges of each chunk (see ``piece_scan``), a small fold for each text
chooses the crossings, and a second pass encodes each chunk between its own.  The ids of a
text's chunks in order are those of the whole text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoplens.llm.piece_scan import SPACE, Pieces, crossings
from shoplens.sources.scratch import stored

CHUNK_CHARS = 50_000  # longer texts are cut
MARGIN = 64  # characters a chunk shares with its neighbours; more than a piece has
ROWS_AT_ONCE = 500


def chunks(docs: DataFrame, size: int) -> DataFrame:
    """(key, id, part, parts, begin, text): the chunks of each text of ``docs`` (id, text)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = " " + batch["text"][i].as_py()
                n, key = max(1, len(text) // size), uuid.uuid4().hex  # the last chunk takes the rest
                for part in range(n):
                    begin = max(0, part * size - MARGIN)
                    yield pa.record_batch([pa.array([key]), batch["id"].slice(i, 1), pa.array([part], pa.int32()), pa.array([n], pa.int32()),
                                           pa.array([part * size - begin], pa.int32()), pa.array([text[begin:(part + 1) * size + MARGIN if part < n - 1 else None]])],
                                          names=["key", "id", "part", "parts", "begin", "text"])

    return docs.mapInArrow(cut, f"key string, id {docs.schema['id'].dataType.simpleString()}, part int, parts int, begin int, text string")


def encode_long(docs: DataFrame, model: bytes, size: int) -> DataFrame:
    """(id, part, ids, source) of ``docs`` (id, text), a row for each chunk."""
    def matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(SentencePieceProcessor(model_proto=model))
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                last = row["part"] == row["parts"] - 1
                end = len(row["text"]) if last else row["begin"] + size
                found.append([x for y in pieces.transfer(row["text"].replace(" ", SPACE), row["begin"], end, row["part"] == 0, last) for x in y])
            yield pa.record_batch([batch["key"], batch["part"], pa.array(found, pa.list_(pa.int32()))], names=["key", "part", "joins"])

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        path = crossings([list(zip(*[iter(x.tolist())] * 4)) for x in rows["joins"]])
        return pd.DataFrame({"key": rows["key"], "part": rows["part"], "entry": [list(x) for x in path[:-1]],
                             "leave": [list(x) for x in path[1:]]})

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(SentencePieceProcessor(model_proto=model))
        for batch in batches:
            found, own = [], []
            for row in batch.to_pylist():
                first = row["begin"] - row["entry"][0]
                end = len(row["text"]) if row["part"] == row["parts"] - 1 else row["begin"] + size + row["leave"][1]
                text = row["text"][first:end]
                found.append(pieces.encode(text.replace(" ", SPACE), tuple(row["entry"]), row["entry"][0]))
                own.append(text[1 if row["part"] == 0 else sum(row["entry"]):])
            yield pa.record_batch([batch["id"], batch["part"], pa.array(found, pa.list_(pa.int32())), pa.array(own, pa.string())],
                                  names=["id", "part", "ids", "source"])

    # An id is given to each text once: chunks are written before they are used.
    parts = stored(chunks(docs, size).repartition("key", "part"), "chunks")
    edges = parts.select("key", "part", "parts", "begin", "text").mapInArrow(matrix, "key string, part int, joins array<int>")
    chosen = edges.groupBy("key").applyInPandas(fold, "key string, part int, entry array<int>, leave array<int>")
    return parts.join(chosen, ["key", "part"]).mapInArrow(
        to_ids, f"id {docs.schema['id'].dataType.simpleString()}, part int, ids array<int>, source string")


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS, with_source: bool = False) -> DataFrame:
    """(id_col, part, ids) of each row: the model's ids of its text.

    A text of more than ``chunk_chars`` characters has several parts, counted from 0; its ids are
    theirs in order.  An empty text has no ids, and a null text null ids.  Rows that repeat are each
    encoded.  Other columns are ignored.  The model must be a byte-pair one that keeps texts as they are.
    ``with_source`` adds a column ``source``: the stretch of the text that the part's ids stand for.
    """
    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(i, ROWS_AT_ONCE)
                texts = rows["text"].to_pylist()
                ids = processor.encode([t or "" for t in texts], num_threads=1)
                yield pa.record_batch([rows["id"], pa.array([0] * len(texts), pa.int32()), pa.array(
                    [None if t is None else x for t, x in zip(texts, ids)], pa.list_(pa.int32())),
                    *([rows["text"]] if with_source else [])], names=["id", "part", "ids", *(["source"] if with_source else [])])

    if chunk_chars <= 2 * MARGIN:
        raise ValueError(f"chunk_chars must be over {2 * MARGIN}")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = rows.where(~is_long).mapInArrow(to_ids, f"id {rows.schema['id'].dataType.simpleString()}, part int, ids array<int>"
                                            + ", source string" * with_source)
    return short.union(encode_long(rows.where(is_long), model, chunk_chars).select(short.columns)).withColumnRenamed("id", id_col)


def as_lists(ids: pa.ListArray) -> list[list[int] | None]:
    """Python lists of ``ids``; converts all their numbers at once."""
    ends = ids.offsets.to_numpy()
    flat = ids.values[int(ends[0]):int(ends[-1])].to_numpy(zero_copy_only=False).tolist()
    return [flat[a:b] if known else None for known, (a, b) in zip(ids.is_valid().to_pylist(), pairwise((ends - ends[0]).tolist()))]


def decode(tokens: DataFrame, model: bytes, id_col: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """(id_col, part, text) of (id_col, part, ids): the text that the ids stand for.

    The texts of a row's parts in order make the whole text.  Null ids give a null text.  The
    columns ``keep`` of ``tokens`` follow."""
    id_type = tokens.schema[id_col].dataType.simpleString()

    def to_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=model)
        lead = pieces.encode("\n")  # what comes first loses a space; later parts keep theirs
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(i, ROWS_AT_ONCE)
                ids, later = as_lists(rows["ids"]), rows["part"].to_pylist()
                texts = pieces.decode([lead + (x or []) if p else x or [] for x, p in zip(ids, later)], num_threads=1)
                yield pa.record_batch([rows["id"], rows["part"], pa.array([
                    None if x is None else t[1:] if p else t for x, t, p in zip(ids, texts, later)], pa.string()),
                    *[rows["kept"].field(c) for c in keep]], names=[id_col, "part", "text", *keep])

    kept = [F.struct(*keep).alias("kept")] if keep else []
    return tokens.select(F.col(id_col).alias("id"), "part", "ids", *kept).mapInArrow(to_text, ", ".join([
        f"`{id_col}` {id_type}, part int, text string", *[f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in keep]]))
