"""The sale-detail job: captured orders, order lines and buyer profiles, each a stream of
messages, become searchable sale lines.

Two queries read the messages, each with its own checkpoint:

* ``start_lines`` joins order lines with orders.  Either may come first, by days: the join
  keeps both sides in its state, on disk with the RocksDB state store, so a batch costs what it
  brings and not what came before.  Every line is stored when it arrives, and stored again
  with its buyer and day when its order is known.
* ``start_records`` stores buyer profiles, and rejected orders with the reason.

Sale lines take the buyer's attributes from the profile table when they are read.  A new
profile thus shows on all lines of its buyer at once and costs one row, even for a buyer who
places a large share of all orders.  Which version of a line, order or profile counts is
decided by log position alone, so the split into batches, replays and re-deliveries don't
change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import cdc, ingest, sales
from shoplens.sources import stores
from shoplens.streaming import run

MESSAGE_SCHEMA = "topic STRING, binlog_file STRING, binlog_pos BIGINT, row_index INT, payload STRING"
ORDERS, LINES, PROFILES = "SHOP_ORDER_INFO", "SHOP_ORDER_DETAIL", "SHOP_USER_INFO"


def images(messages: DataFrame, topic: str) -> DataFrame:
    """The row images of one topic, with the payload that they came as."""
    return messages.where(F.col("topic") == topic).select(
        *stores.LOG_POSITION, "payload", F.from_json("payload", "map<string, string>").alias("image"))


def order_lines(messages: DataFrame, topic: str = LINES) -> DataFrame:
    """Typed order lines with their log positions."""
    image = F.col("image")
    return images(messages, topic).select(
        image["id"].alias("order_detail_id"), *stores.LOG_POSITION, *cdc.typed_line(image)).where("order_detail_id <> ''")


def sale_lines(messages: DataFrame, line_topic: str = LINES, order_topic: str = ORDERS) -> DataFrame:
    """Every order line, waiting, and again with each valid order that it belongs to."""
    lines = order_lines(messages, line_topic)
    orders = ingest.classify_orders(images(messages, order_topic)).where("reason IS NULL").select(
        F.col("id").alias("known_id"), "user_id", F.col("create_date").alias("dt"),
        *[F.col(a).alias(b) for a, b in zip(stores.LOG_POSITION, stores.ORDER_POSITION)])
    joined = lines.join(orders, F.col("order_id") == F.col("known_id")).withColumn("waiting", F.lit(False))
    columns = [f.name for f in stores.SALE_LINE_SCHEMA.fields]
    alone = lines.withColumn("waiting", F.lit(True))
    return joined.select(*columns).unionByName(alone.select(*[c for c in columns if c in alone.columns]), allowMissingColumns=True)


def lines_handler(spark: SparkSession, lines_root: str):
    table = stores.sale_line_store(spark, lines_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(table.one_per_key(batch), batch_id)

    return handle


def start_lines(messages: DataFrame, lines_root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    return run(sale_lines(messages), lines_handler(messages.sparkSession, lines_root), checkpoint, trigger)


def records_handler(spark: SparkSession, profiles_root: str, rejects_root: str):
    profiles = stores.profile_store(spark, profiles_root)
    rejects = stores.order_reject_store(spark, rejects_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        image = F.col("image")
        found = images(batch, PROFILES).select(image["user_id"].alias("user_id"), *stores.LOG_POSITION, *cdc.typed_profile(image))
        profiles.write_batch(profiles.one_per_key(found.where("user_id <> ''")), batch_id)
        bad = ingest.classify_orders(images(batch, ORDERS)).where("reason IS NOT NULL")
        rejects.write_batch(bad.select(*stores.LOG_POSITION, "reason", F.col("payload").alias("image"))
                            .dropDuplicates(stores.LOG_POSITION), batch_id)

    return handle


def start_records(messages: DataFrame, profiles_root: str, rejects_root: str, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    return run(messages, records_handler(messages.sparkSession, profiles_root, rejects_root), checkpoint, trigger)


def sale_detail(spark: SparkSession, lines_root: str, profiles_root: str, day=None) -> DataFrame:
    """The stored sale lines, of one day or of all, with what is known of their buyers.

    With ``day``, only that day's lines and those that were stored while they waited are read.  If
    repeated inserts of an order name several days, its lines then show on each of them."""
    lines = stores.sale_line_store(spark, lines_root).read(only=None if day is None else [None, day]).where("dt IS NOT NULL")
    return lines.join(stores.profile_store(spark, profiles_root).read(), "user_id", "left").select(*sales.SALE_COLUMNS)
