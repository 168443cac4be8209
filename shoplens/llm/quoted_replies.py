"""Conversations from messages that quote each other.

Quoted lines start with one ``>`` for each level.  A passage is a paragraph at one level; its
normalised form is hashed and looked up among the messages that wrote it as text of their own.
Many may have written it, so it is hashed together with the quotes below it too, one level more
at a time: the writer that quoted the same is the one replied to, and of several the latest
before the reply.  Following replies upwards, with twice the distance in every pass, gives each
message its conversation and depth.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.scratch import stored

_MARKS = re.compile(r"(?:[ \t]{0,3}>)+ ?")
_ATTRIBUTION = re.compile(r"\S.{0,300}:\s*$")  # "On Monday, A. wrote:" in any language


def quote_levels(text: str) -> list[tuple[int, str]]:
    """(level, line) of each line of a message, without its quote marks.

    A line that ends in a colon right before a deeper quote introduces it; it is part of it."""
    lines = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        lines.append((marks[0].count(">"), line[marks.end():]) if marks else (0, line))
    for i in range(len(lines) - 1):
        if lines[i + 1][0] > lines[i][0] and _ATTRIBUTION.match(lines[i][1]):
            lines[i] = (lines[i + 1][0], "")
    return lines


def passages(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """(level, words): each run of lines of one level without an empty line, normalised."""
    found: list[tuple[int, list[str]]] = []
    fresh = True
    for level, line in lines:
        words = line.casefold().split()
        if words and (fresh or found[-1][0] != level):
            found.append((level, words))
        elif words:
            found[-1][1].extend(words)
        fresh = not words
    return [(level, " ".join(words)) for level, words in found]


def named(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest()


def in_context(found: list[tuple[int, str]]) -> list[dict]:
    """Each passage, and all of a level as one, by itself and with one to all of the levels it quotes."""
    levels: dict[int, list[str]] = {}
    for level, words in found:
        levels.setdefault(level, []).append(words)
    whole = {level: named("\n".join(x)) for level, x in levels.items()}
    keys = []
    for level, own in levels.items():
        for words in dict.fromkeys([*own, "\n".join(own)]):
            key, depth = named(words), 0
            keys.append({"level": level, "hash": key, "depth": depth, "size": len(words)})
            while level + depth + 1 in whole:
                depth += 1
                key = hashlib.blake2b(key + whole[level + depth], digest_size=16).digest()
                keys.append({"level": level, "hash": key, "depth": depth, "size": len(words)})
    return keys


def parsed(messages: DataFrame) -> DataFrame:
    """Messages (id, sent, text) with their own text and all passages, hashed."""
    ids, sent = (messages.schema[c].dataType.simpleString() for c in ("id", "sent"))
    kind = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.binary()), ("depth", pa.int32()), ("size", pa.int32())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, found = [], []
            for text in batch["text"].to_pylist():
                lines = quote_levels(text or "")
                own.append(None if text is None else "\n".join(x for level, x in lines if not level).strip())
                found.append(in_context(passages(lines)))
            yield pa.record_batch([batch["id"], batch["sent"], pa.array(own, pa.string()), pa.array(found, kind)],
                                  names=["id", "sent", "text", "passages"])

    return messages.select("id", "sent", "text").mapInArrow(
        parse, f"id {ids}, sent {sent}, text string, passages array<struct<level:int,hash:binary,depth:int,size:int>>")


def reply_links(found: DataFrame) -> DataFrame:
    """(id, parent): the earlier message that each message replies to, where its quotes tell."""
    each = found.where("id IS NOT NULL").select("id", "sent", F.inline("passages"))
    # In order of passage and time; a passage that very many messages share fills several parts.
    at = F.struct("sent", "id")
    rows = stored(each.repartitionByRange("hash", "sent", "id").withColumn("part", F.spark_partition_id())
                  .withColumn("writer", F.when(F.col("level") == 0, at)), "passages")
    before = Window.partitionBy("hash", "part").orderBy("sent", "id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # The writers at a row's own time and id are that message itself, so they are left out.
    steps = rows.groupBy("hash", "part", "sent", "id").agg(F.max("writer").alias("writer"))
    parts = rows.groupBy("hash", "part").agg(F.max("writer").alias("writer")).select(
        "hash", "part", F.max("writer").over(earlier).alias("carried"))
    latest = steps.select("hash", "part", "sent", "id", F.max("writer").over(before).alias("latest"))
    quotes = rows.where("level > 0").drop("writer").join(latest.where("latest IS NOT NULL").drop("sent"), ["hash", "part", "id"], "left").join(
        parts.where("carried IS NOT NULL"), ["hash", "part"], "left").withColumn("writer", F.coalesce("latest", "carried"))
    return quotes.where("writer IS NOT NULL").groupBy("id").agg(
        F.max(F.struct(-F.col("level"), "depth", "size", "writer")).alias("best")).select("id", F.col("best.writer.id").alias("parent"))


def tops(links: DataFrame) -> DataFrame:
    """(id, top, depth): the message that starts each reply's conversation, and the steps to it."""
    paths = stored(links.select("id", F.col("parent").alias("top"), F.lit(1).cast("long").alias("depth")), "replies")
    while True:
        above = paths.select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        if paths.join(above, "top", "left_semi").isEmpty():
            return paths
        paths = stored(paths.join(above, "top", "left").select(
            "id", F.coalesce("higher", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "replies")


def conversations(messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent", text_col: str = "text") -> DataFrame:
    """(conversation, depth, sent, id_col, parent, text), each conversation in reply order.

    ``conversation`` is the id of the message that starts it, ``depth`` the number of replies up to
    it, and ``text`` the message without quotes.  A message comes after the one it replies to.  A
    message whose quotes nobody wrote before it, an empty one and a null one start conversations of
    their own.  Of several writers of a passage, the one
    whose own quotes the reply repeats counts, or else the latest before it.  Rows that repeat an id
    count as one message in links and are each returned; rows without an id have no conversation.
    Other columns are ignored.
    """
    rows = messages.select(F.col(id_col).alias("id"), F.col(sent_col).alias("sent"), F.col(text_col).alias("text"))
    found = stored(parsed(rows), "passages")
    # A repeated id takes its first time, so that replies always lead to earlier messages.
    first = found.where("id IS NOT NULL").groupBy("id").agg(F.min("sent").alias("first"))
    links = stored(reply_links(found.join(first, "id").withColumn("sent", F.col("first"))), "links")
    return (found.join(links.join(tops(links), "id"), "id", "left")
            .select(F.coalesce("top", "id").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent",
                    F.col("id").alias(id_col), "parent", "text")
            .orderBy("conversation", "depth", "sent", id_col))
