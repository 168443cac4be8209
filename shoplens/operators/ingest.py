"""Decode raw messages and change-log images into typed records, and quarantine
what cannot be decoded, with the first failing check as the reason.

Decoding is one pass of built-in expressions over each message: the payload is
parsed once with a declared schema in which the device id and the time keep their
JSON kind (see ``shoplens.functions.json_typing``).  Accepted and rejected rows come
from the same classified frame, so together they are exactly the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import epoch_ms_to_timestamp, utc_date_of_ms, utc_hour_of_ms
from shoplens.functions.json_typing import decode_object, is_json_object, json_long, json_string
from shoplens.functions.text import (
    is_exact_datetime_text, is_plain_decimal, parse_plain_decimal,
)
from shoplens.sources.topics import COORDINATES, distinct_messages

LAUNCH_FIELDS = ["uid", "appid", "area", "os", "ch", "type", "vs"]
LAUNCH_COLUMNS = (COORDINATES + ["mid"] + LAUNCH_FIELDS
                  + ["ts", "event_time", "log_date", "log_hour"])

EVENT_FIELDS = ["type", "mid", "uid", "os", "appid", "area", "evid", "pgid", "npgid", "itemid"]
EVENT_COLUMNS = COORDINATES + EVENT_FIELDS + ["ts", "event_time", "log_date", "log_hour"]

ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]
IMAGE_COORDINATES = ["binlog_file", "binlog_pos", "row_index"]
ORDER_COLUMNS = IMAGE_COORDINATES + ORDER_FIELDS + ["create_date", "create_hour"]


def _with_calendar(df: DataFrame) -> DataFrame:
    ts = F.col("ts")
    return (df.withColumn("event_time", epoch_ms_to_timestamp(ts))
              .withColumn("log_date", utc_date_of_ms(ts))
              .withColumn("log_hour", utc_hour_of_ms(ts)))


def _classify_payload(messages: DataFrame, fields: list[str]) -> DataFrame:
    """Decode each payload and add the fields plus ``reason`` (NULL when the message
    is a valid record: a JSON object with a string mid and an integer ts)."""
    text = [f for f in fields if f != "mid"]
    d = F.col("_d")
    decoded = messages.withColumn("_d", decode_object(F.col("payload"), ["mid", "ts"], text)).select(
        "*",
        is_json_object(d).alias("_obj"),
        json_string(d["mid"]).alias("_mid"),
        json_long(d["ts"]).alias("_ts"),
        *[d[f].alias(f"_{f}") for f in text],
    )
    reason = (F.when(~F.col("_obj"), F.lit("bad_json"))
               .when(F.col("_mid").isNull(), F.lit("missing_mid"))
               .when(F.col("_ts").isNull(), F.lit("bad_ts")))
    return decoded.withColumn("reason", reason)


def classify_launches(messages: DataFrame) -> DataFrame:
    """Launch messages with decoded columns and a ``reason`` (NULL = valid)."""
    c = _classify_payload(messages, ["mid"] + LAUNCH_FIELDS)
    extra = [x for x in ("arrival_ts",) if x in messages.columns]
    out = c.select(*COORDINATES, *extra, "payload", "reason",
                   F.col("_mid").alias("mid"),
                   *[F.col(f"_{f}").alias(f) for f in LAUNCH_FIELDS],
                   F.col("_ts").alias("ts"))
    return _with_calendar(out)


def only_valid(classified: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose ``reason`` is NULL, projected to ``columns``.

    Emitted through a generator (one record, or none, per row) rather than a
    filter: a filter would be pushed below the decoding projection and re-run the
    JSON parse once per condition, while a generator is a barrier, so each payload
    is parsed exactly once."""
    record = F.when(F.col("reason").isNull(), F.array(F.struct(*columns)))
    return classified.select(F.inline(record))


def valid_launches(messages: DataFrame) -> DataFrame:
    """Typed launches: one row per valid message given (dedupe the messages first
    when copies matter to the caller)."""
    return only_valid(classify_launches(messages), LAUNCH_COLUMNS)


def launch_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not launches, each with its first failing check:
    bad_json, missing_mid or bad_ts."""
    return (classify_launches(distinct_messages(messages))
            .where(F.col("reason").isNotNull())
            .select(*COORDINATES, "payload", "reason"))


def classify_events(messages: DataFrame) -> DataFrame:
    """Behaviour-event messages with decoded columns and a ``reason`` (NULL = valid)."""
    c = _classify_payload(messages, EVENT_FIELDS)
    out = c.select(*COORDINATES, "payload", "reason",
                   *[F.col(f"_{f}").alias(f) for f in EVENT_FIELDS],
                   F.col("_ts").alias("ts"))
    return _with_calendar(out)


def valid_events(messages: DataFrame) -> DataFrame:
    """Typed events, one row per valid message given; works on a stream too."""
    return only_valid(classify_events(messages), EVENT_COLUMNS)


def decode_events(messages: DataFrame) -> DataFrame:
    """Typed, device-keyed behaviour events, each message once."""
    return valid_events(distinct_messages(messages))


def event_reject_counts(messages: DataFrame) -> DataFrame:
    """Number of distinct rejected event messages per reason."""
    return (classify_events(distinct_messages(messages))
            .where(F.col("reason").isNotNull()).groupBy("reason").count())


def events_from_log(event_log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed events from the already-decoded event table: rows with a device and a
    time, with UTC calendar fields.  ``dedupe`` keeps each message once; jobs whose
    aggregates ignore copies skip that shuffle."""
    df = event_log.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
    if dedupe:
        df = df.dropDuplicates(COORDINATES)
    return _with_calendar(df).select(*EVENT_COLUMNS)


# --- change-log images -----------------------------------------------------------

def row_images(change_log: DataFrame, table: str, event_types: list[str],
               database: str = "shop") -> DataFrame:
    """One row per after-row image of the given table's ROWDATA entries, with its
    0-based ``row_index``; the scan filters are pushed into parquet."""
    entries = change_log.where(
        (F.col("entry_type") == "ROWDATA") & (F.col("database_name") == database)
        & (F.col("table_name") == table) & F.col("event_type").isin(*event_types))
    return entries.select(
        "binlog_file", "binlog_pos", "exec_ts", "event_type",
        F.posexplode("after_rows").alias("row_index", "image"))


def order_insert_images(change_log: DataFrame) -> DataFrame:
    return row_images(change_log, "order_info", ["INSERT"])


def classify_orders(images: DataFrame) -> DataFrame:
    """Order images with typed columns and a ``reason`` (NULL = valid order)."""
    img = F.col("image")
    amount_text = img["total_amount"]
    created = img["create_time"]
    reason = (F.when(F.coalesce(img["id"], F.lit("")) == "", F.lit("missing_id"))
               .when(~is_plain_decimal(amount_text), F.lit("bad_amount"))
               .when(~is_exact_datetime_text(created), F.lit("bad_time")))
    cols = [img[f].alias(f) for f in ORDER_FIELDS if f != "total_amount"]
    extra = [x for x in ("exec_ts", "event_type", "payload") if x in images.columns]
    return images.select(
        "binlog_file", "binlog_pos", "row_index", *extra, "image", reason.alias("reason"),
        parse_plain_decimal(amount_text).alias("total_amount"), *cols,
    ).withColumn("create_date", F.when(is_exact_datetime_text(F.col("create_time")),
                                       F.to_date(F.substring("create_time", 1, 10)))
    ).withColumn("create_hour", F.when(is_exact_datetime_text(F.col("create_time")),
                                       F.substring("create_time", 12, 2)))


def decode_orders(images: DataFrame) -> DataFrame:
    """Valid orders, one row per valid image (repeated images repeat)."""
    c = classify_orders(images)
    return c.where(F.col("reason").isNull()).select(*ORDER_COLUMNS)


def order_rejects(images: DataFrame) -> DataFrame:
    """Images that are not orders, each image once, with the first failing check
    (missing_id, bad_amount, bad_time) and the image as a JSON object of text."""
    c = classify_orders(images.dropDuplicates(IMAGE_COORDINATES))
    return c.where(F.col("reason").isNotNull()).select(
        *IMAGE_COORDINATES, "reason", F.to_json("image").alias("image"))


def order_table(orders: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The keyed order table: one row per id, the image with the smallest
    (binlog_file, binlog_pos, row_index).  A partial (map-side) min per id runs
    before the shuffle, so re-delivered copies never cross the network twice.  Only
    ``fields`` (by default all) besides the id are shuffled and returned."""
    fields = fields or [f for f in ORDER_FIELDS if f != "id"] + ["create_date", "create_hour"]
    best = F.min(F.struct(*IMAGE_COORDINATES, *fields)).alias("_o")
    return orders.groupBy("id").agg(best).select(
        "id", *[F.col(f"_o.{f}").alias(f) for f in fields])
