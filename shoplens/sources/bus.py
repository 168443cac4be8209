"""The message bus on a cluster: Kafka topics as message DataFrames and back.

Messages everywhere in this package have the columns (topic, part_no, msg_offset,
arrival_ts, payload); these helpers map Kafka's (topic, partition, offset,
timestamp, value) onto them, so every job runs unchanged on a live bus.  They need
the ``spark-sql-kafka`` connector on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_messages(raw: DataFrame) -> DataFrame:
    return raw.select(
        "topic", F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("payload"))


def read_topics(spark: SparkSession, servers: str, topic: str | None = None, pattern: str | None = None,
                starting: str = "earliest", max_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of messages of one topic (``subscribe``) or of every
    topic matching a regular expression (``subscribePattern``)."""
    if (topic is None) == (pattern is None):
        raise ValueError("give exactly one of topic or pattern")
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting))
    reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", pattern)
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    return _as_messages(reader.load())


def publish_topics(messages: DataFrame, servers: str) -> None:
    """Write unkeyed messages (topic, payload) of a batch DataFrame, e.g. inside
    ``foreachBatch``; Kafka picks partitions for unkeyed records."""
    (messages.select("topic", F.col("payload").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).save())
