"""Message-bus topics as DataFrames.

A topic is a stream of messages addressed by (topic, part_no, msg_offset).  The bus
may deliver a message more than once (a consumer re-read); such copies share their
coordinates and are one message.  The same payload under a new offset is a
producer retry and a different message.

Offline, a topic is a filter on a message table; live, the same filters apply to a
streaming DataFrame (a file stream here, ``format("kafka")`` with ``subscribe`` or
``subscribePattern`` on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COORDINATES = ["topic", "part_no", "msg_offset"]
MESSAGE_COLUMNS = ["topic", "part_no", "msg_offset", "arrival_ts", "payload"]

MESSAGES_PER_TASK = 500_000

DEFAULT_LAUNCH_TOPIC = "SHOP_STARTUP"
DEFAULT_LAUNCH_PATTERN = "SHOP_STARTUP.*"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each (topic, part_no, msg_offset) once.  Copies are whole-row equal, so
    which copy survives does not matter; the shuffle is keyed by the coordinates,
    which are spread evenly.

    Payloads are sorted to find the copies.  So that a task never sorts more than about
    ``MESSAGES_PER_TASK``, messages are dealt out first, to more tasks the more there are."""
    if not messages.isStreaming:
        width = messages.count() // MESSAGES_PER_TASK + 1
        wider = [width] if width > int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
        messages = messages.repartition(*wider, *COORDINATES)
    return messages.dropDuplicates(COORDINATES)


def topic_source(messages: DataFrame, topic: str = DEFAULT_LAUNCH_TOPIC,
                 dedupe: bool = True) -> DataFrame:
    """Messages of one topic, matched exactly (case-sensitive, untrimmed).

    The equality filter is pushed into the parquet scan."""
    out = messages.where(F.col("topic") == F.lit(topic)).select(*MESSAGE_COLUMNS)
    return distinct_messages(out) if dedupe else out


def topic_pattern_filter(pattern: str):
    """Whole-name, case-sensitive regular-expression match on the topic."""
    return F.col("topic").rlike(rf"\A(?:{pattern})\z")


def topic_pattern_source(messages: DataFrame, pattern: str = DEFAULT_LAUNCH_PATTERN,
                         dedupe: bool = True) -> DataFrame:
    """Messages of every topic whose whole name matches ``pattern``, merged."""
    out = messages.where(topic_pattern_filter(pattern)).select(*MESSAGE_COLUMNS)
    return distinct_messages(out) if dedupe else out
