"""Jobs that watch over the inputs: feed health and the database behind the change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cdc, feeds, ingest
from shoplens.sources.tables import read_table


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_health(read_table(spark, folder, "launch_msgs"), read_table(spark, folder, "event_log"),
                             ingest.order_insert_images(read_table(spark, folder, "change_log")))


def shop_snapshot(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    return cdc.database_snapshot(read_table(spark, folder, "change_log"), as_of)


FEED_HEALTH_SQL = """
WITH launches AS (
  SELECT 'launch' AS feed, concat_ws('|', topic, part_no, msg_offset) AS message, arrival_ts,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
  FROM launch_msgs
), images AS (
  SELECT concat_ws('|', binlog_file, binlog_pos, i) AS message, exec_ts, after_rows[i] AS image
  FROM (SELECT *, generate_subscripts(after_rows, 1) AS i FROM change_log
        WHERE entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name = 'order_info' AND event_type = 'INSERT')
), arrivals AS (
  SELECT feed, message, arrival_ts,
         CASE WHEN json_type(j, '$.mid') = 'VARCHAR' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts
  FROM launches
  UNION ALL
  SELECT 'event', concat_ws('|', topic, part_no, msg_offset), arrival_ts, CASE WHEN mid IS NOT NULL THEN ts END FROM event_log
  UNION ALL
  SELECT 'order', message, exec_ts,
         CASE WHEN image['id'] <> '' AND regexp_full_match(image['total_amount'], '-?[0-9]+(\\.[0-9]{0,2})?')
               AND regexp_full_match(image['create_time'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN epoch_ms(try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S')) END
  FROM images
), counts AS (
  SELECT feed, date_trunc('hour', arrival_ts) AS arrival_hour, count(*) AS received, count(DISTINCT message) AS messages,
         count(DISTINCT CASE WHEN ts IS NULL THEN message END) AS rejected,
         count(DISTINCT CASE WHEN epoch_us(arrival_ts) - ts::HUGEINT * 1000 > 2000000 THEN message END) AS late
  FROM arrivals GROUP BY ALL
), hours AS (
  SELECT feed, unnest(generate_series(min(arrival_hour), max(arrival_hour), INTERVAL 1 HOUR)) AS arrival_hour FROM counts GROUP BY feed
)
SELECT feed, arrival_hour, coalesce(received, 0) AS received, coalesce(messages, 0) AS messages,
       coalesce(rejected, 0) AS rejected, coalesce(late, 0) AS late
FROM hours LEFT JOIN counts USING (feed, arrival_hour)
"""

SHOP_SNAPSHOT_SQL = """
WITH images AS (
  SELECT table_name, binlog_file, binlog_pos, i, event_type, exec_ts, after_rows[i] AS image
  FROM (SELECT *, generate_subscripts(after_rows, 1) AS i FROM change_log
        WHERE entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name IS NOT NULL
          AND event_type IN ('INSERT', 'UPDATE', 'DELETE'))
), known AS (
  SELECT *, CASE WHEN table_name = 'user_info' THEN image['user_id'] ELSE image['id'] END AS row_id FROM images
), last AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_id ORDER BY binlog_file DESC, binlog_pos DESC, i DESC) AS back
  FROM known WHERE row_id <> ''
)
SELECT table_name, row_id, image, exec_ts AS changed_at FROM last WHERE back = 1 AND event_type <> 'DELETE'
"""
