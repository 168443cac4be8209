"""Declared schemas of the input tables and a reader that applies them.

Schemas are declared, never inferred: a file with an unexpected column type fails
at read time instead of silently changing a job's results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw launch messages as they come off the bus.
LAUNCH_MSGS = ("topic STRING, part_no INT, msg_offset BIGINT, arrival_ts TIMESTAMP, "
               "payload STRING")

# Behaviour events, decoded one per message.
EVENT_LOG = ("topic STRING, part_no INT, msg_offset BIGINT, arrival_ts TIMESTAMP, "
             "type STRING, mid STRING, uid STRING, os STRING, appid STRING, area STRING, "
             "evid STRING, pgid STRING, npgid STRING, itemid STRING, ts BIGINT")

# Change-data-capture entries of the shop database.
CHANGE_LOG = ("binlog_file STRING, binlog_pos BIGINT, exec_ts TIMESTAMP, database_name STRING, "
              "table_name STRING, entry_type STRING, event_type STRING, "
              "after_rows ARRAY<MAP<STRING, STRING>>")

# Which changes to publish: table, comma-separated change types, topic.
CDC_RULES = "table_name STRING, types STRING, topic STRING"

# Order regions.
PROVINCE = "province_id STRING, name STRING, region_name STRING, area_code STRING"

SCHEMAS = {
    "launch_msgs": LAUNCH_MSGS,
    "event_log": EVENT_LOG,
    "change_log": CHANGE_LOG,
    "cdc_rules": CDC_RULES,
    "province": PROVINCE,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))
