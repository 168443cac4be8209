"""Change-data capture: filter the database change log to configured tables and
change types, flatten row images to JSON messages and route them to topics; and
rebuild current tables (buyer profiles, order lines) from the captured images.

Joins are left to the planner, which broadcasts the rules while they are few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import is_digits, parse_plain_decimal

DEFAULT_SUBSCRIPTION = r"shop\..*"
CHANGE_LOG_COLUMNS = ["binlog_file", "binlog_pos", "exec_ts", "database_name", "table_name",
                      "entry_type", "event_type", "after_rows"]
LOG_ORDER = ["binlog_file", "binlog_pos", "row_index"]


def row_entries(change_log: DataFrame, subscription: str = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """ROWDATA entries whose ``database.table`` matches the subscription as a whole,
    case-sensitive.  Repeated entries stay repeated."""
    full = F.concat(F.coalesce(F.col("database_name"), F.lit("")), F.lit("."),
                    F.coalesce(F.col("table_name"), F.lit("")))
    return change_log.where((F.col("entry_type") == "ROWDATA")
                            & F.col("table_name").isNotNull()
                            & full.rlike(rf"\A(?:{subscription})\z")).select(*CHANGE_LOG_COLUMNS)


def rule_expansion(rules: DataFrame) -> DataFrame:
    """One row per (table_name, event_type) of the rules: types split on commas,
    trimmed of white space, upper-cased, empty parts dropped, repeats collapsed."""
    parts = rules.select("table_name", "topic", F.explode(F.split(F.col("types"), ",")).alias("t"))
    return (parts.select("table_name", F.upper(F.regexp_replace("t", r"\A\s+|\s+\z", "")).alias("event_type"), "topic")
            .where(F.col("event_type") != "").dropDuplicates(["table_name", "event_type"])
            .select("table_name", "event_type", "topic"))


def monitored_changes(entries: DataFrame, expanded_rules: DataFrame) -> DataFrame:
    """Entries whose (table_name, event_type) is configured."""
    keys = expanded_rules.select("table_name", "event_type")
    return entries.join(keys, ["table_name", "event_type"], "left_semi").select(*CHANGE_LOG_COLUMNS)


def after_images(changes: DataFrame) -> DataFrame:
    """One JSON object of post-change values per affected row, with its 0-based
    position in the entry."""
    return changes.select(
        "binlog_file", "binlog_pos", F.posexplode("after_rows").alias("row_index", "image"),
        "table_name", "event_type",
    ).select("binlog_file", "binlog_pos", "row_index", "table_name", "event_type",
             F.to_json("image").alias("payload"))


def route(images: DataFrame, expanded_rules: DataFrame) -> DataFrame:
    """Each flattened change with its table's topic."""
    topics = expanded_rules.select("table_name", "topic").distinct()
    return images.join(topics, "table_name").select(
        "topic", "binlog_file", "binlog_pos", "row_index", "payload")


def capture(change_log: DataFrame, rules: DataFrame,
            subscription: str = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """The whole capture path: entries -> configured changes -> images -> topics."""
    expanded = rule_expansion(rules)
    changes = monitored_changes(row_entries(change_log, subscription), expanded)
    return route(after_images(changes), expanded)


def _images(change_log: DataFrame, table: str, event_types: list[str]) -> DataFrame:
    entries = change_log.where(
        (F.col("entry_type") == "ROWDATA") & (F.col("database_name") == "shop")
        & (F.col("table_name") == table) & F.col("event_type").isin(*event_types))
    return entries.select("binlog_file", "binlog_pos",
                          F.posexplode("after_rows").alias("row_index", "image"))


def _int_or_null(s):
    return F.when(is_digits(s), s.try_cast("int"))


def latest_users(change_log: DataFrame) -> DataFrame:
    """Current buyer profiles: per user_id the image of the latest entry by
    (binlog_file, binlog_pos, row_index); a later image replaces the whole row."""
    img = _images(change_log, "user_info", ["INSERT", "UPDATE"]).where(
        F.coalesce(F.col("image")["user_id"], F.lit("")) != "")
    fields = ["login_name", "user_gender", "user_age", "user_level"]
    best = F.max_by(F.struct(*[F.col("image")[f].alias(f) for f in fields]), F.struct(*LOG_ORDER)).alias("_u")
    latest = img.groupBy(F.col("image")["user_id"].alias("user_id")).agg(best)
    return latest.select("user_id", *typed_profile(F.col("_u")))


def typed_line(image: Column) -> list[Column]:
    """The typed columns of an order line's image, but for its id."""
    return [image["order_id"].alias("order_id"), image["sku_id"].alias("sku_id"), image["sku_name"].alias("sku_name"),
            image["sku_tm_id"].alias("sku_tm_id"), parse_plain_decimal(image["sku_price"]).alias("sku_price"),
            F.when(is_digits(image["sku_num"]), image["sku_num"].try_cast("bigint")).alias("sku_num"),
            image["create_time"].alias("create_time")]


def typed_profile(image: Column) -> list[Column]:
    """The typed columns of a buyer's image, but for the id."""
    return [image["login_name"].alias("login_name"), image["user_gender"].alias("user_gender"),
            _int_or_null(image["user_age"]).alias("user_age"), _int_or_null(image["user_level"]).alias("user_level")]


def captured_order_lines(change_log: DataFrame) -> DataFrame:
    """Typed order lines from order-detail inserts, one per line id (the image at
    the smallest log position)."""
    img = _images(change_log, "order_detail", ["INSERT"]).where(
        F.coalesce(F.col("image")["id"], F.lit("")) != "")
    fields = ["order_id", "sku_id", "sku_name", "sku_tm_id", "sku_price", "sku_num", "create_time"]
    best = F.min_by(F.struct(*[F.col("image")[f].alias(f) for f in fields]), F.struct(*LOG_ORDER)).alias("_l")
    first = img.groupBy(F.col("image")["id"].alias("order_detail_id")).agg(best)
    return first.select("order_detail_id", *typed_line(F.col("_l")))


def database_snapshot(change_log: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Every row of the shop database as its last change left it, by default now, else at ``as_of``.

    A row is known by its id (a buyer by ``user_id``); images without one are ignored.  A later
    image replaces the whole row, a deleted row is gone until it is inserted again, and
    re-delivered entries change nothing."""
    entries = change_log.where(
        (F.col("entry_type") == "ROWDATA") & (F.col("database_name") == "shop") & F.col("table_name").isNotNull()
        & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    if as_of is not None:
        entries = entries.where(F.col("exec_ts") <= F.lit(as_of))
    image = F.col("image")
    images = entries.select("*", F.posexplode("after_rows").alias("row_index", "image")).withColumn(
        "row_id", F.when(F.col("table_name") == "user_info", image["user_id"]).otherwise(image["id"])).where("row_id <> ''")
    last = F.max_by(F.struct("event_type", "image", "exec_ts"), F.struct(*LOG_ORDER)).alias("last")
    return images.groupBy("table_name", "row_id").agg(last).where("last.event_type <> 'DELETE'").select(
        "table_name", "row_id", "last.image", F.col("last.exec_ts").alias("changed_at"))
