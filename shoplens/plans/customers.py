"""Reports on buyers and devices over a folder of input tables, each with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import audience, cdc, customers, ingest, revenue, sales
from shoplens.plans import events, launches, orders
from shoplens.plans.reference_sql import ORDER_IMAGES, VALID_LAUNCHES
from shoplens.sources.scratch import stored
from shoplens.sources.tables import read_table


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.device_retention(launches.launches(spark, folder))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_buyers(orders.order_table(spark, folder, ["create_date", "user_id", "total_amount"]))


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    log = read_table(spark, folder, "change_log")
    return customers.order_outcomes(ingest.row_images(log, "order_info", ["INSERT", "UPDATE", "DELETE"]))


def buyer_history(spark: SparkSession, folder: str) -> DataFrame:
    log = read_table(spark, folder, "change_log")
    return customers.buyer_history(ingest.row_images(log, "user_info", ["INSERT", "UPDATE"]))


def sale_detail_as_ordered(spark: SparkSession, folder: str) -> DataFrame:
    lines = cdc.captured_order_lines(read_table(spark, folder, "change_log"))
    made = orders.order_table(spark, folder, ["user_id", "create_date", "create_time"])
    return sales.as_ordered(lines, made, buyer_history(spark, folder))


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    lines = cdc.captured_order_lines(read_table(spark, folder, "change_log")).select("order_id", "sku_id")
    ordered = orders.order_table(spark, folder, ["user_id", "create_time"]).select(
        F.col("id").alias("order_id"), "user_id",
        F.unix_millis(F.concat("create_time", F.lit("Z")).cast("timestamp")).alias("ordered_ms"))
    return customers.purchase_funnel(events.events(spark, folder), lines.join(ordered, "order_id"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return customers.bought_together(orders.captured_order_lines(spark, folder))


DEVICE_RETENTION_SQL = VALID_LAUNCHES + """
, cohorts AS (SELECT mid, min(log_date) AS cohort_day FROM first_launch GROUP BY mid
), sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, log_date, any_value(cohort_size) AS cohort_size, count(*) AS devices,
       count(*) / any_value(cohort_size) AS retention
FROM first_launch JOIN cohorts USING (mid) JOIN sizes USING (cohort_day) GROUP BY cohort_day, log_date
"""

REPEAT_BUYERS_SQL = ORDER_IMAGES + """
, weekly AS (SELECT *, CAST(date_trunc('week', create_date) AS DATE) AS week_start FROM order_table
), totals AS (SELECT week_start, sum(total_amount) AS total FROM weekly GROUP BY week_start)
SELECT week_start, user_id, count(DISTINCT create_date) AS order_days, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(CAST(any_value(total) AS DOUBLE), 0) AS revenue_share
FROM weekly JOIN totals USING (week_start) WHERE user_id <> ''
GROUP BY week_start, user_id HAVING count(DISTINCT create_date) > 1
"""

ORDER_OUTCOMES_SQL = ORDER_IMAGES + """
, changes AS (
  SELECT binlog_file, binlog_pos, event_type, i AS row_index, after_rows[i] AS image
  FROM (SELECT *, generate_subscripts(after_rows, 1) AS i FROM change_log
        WHERE entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name = 'order_info'
          AND event_type IN ('INSERT', 'UPDATE', 'DELETE'))
), latest AS (
  SELECT image['id'] AS id, CASE WHEN event_type = 'DELETE' THEN 'deleted' WHEN image['order_status'] = '1002' THEN 'paid'
         WHEN image['order_status'] = '1003' THEN 'cancelled' ELSE 'open' END AS outcome
  FROM changes QUALIFY row_number() OVER (PARTITION BY image['id'] ORDER BY binlog_file DESC, binlog_pos DESC, row_index DESC) = 1)
SELECT create_date, CAST(sum(total_amount) AS DECIMAL(28,2)) AS gross,
       CAST(coalesce(sum(total_amount) FILTER (outcome = 'paid'), 0) AS DECIMAL(28,2)) AS paid,
       CAST(coalesce(sum(total_amount) FILTER (outcome = 'cancelled'), 0) AS DECIMAL(28,2)) AS cancelled,
       CAST(coalesce(sum(total_amount) FILTER (outcome = 'deleted'), 0) AS DECIMAL(28,2)) AS deleted,
       CAST(coalesce(sum(total_amount) FILTER (outcome = 'open'), 0) AS DECIMAL(28,2)) AS "open"
FROM order_table JOIN latest USING (id) GROUP BY create_date
"""

ORDER_LINES = ORDER_IMAGES + """
, lines AS (
  SELECT image['order_id'] AS order_id, image['sku_id'] AS sku_id
  FROM (SELECT binlog_file, binlog_pos, i, after_rows[i] AS image
        FROM (SELECT *, generate_subscripts(after_rows, 1) AS i FROM change_log
              WHERE entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name = 'order_detail'
                AND event_type = 'INSERT'))
  WHERE image['id'] <> ''
  QUALIFY row_number() OVER (PARTITION BY image['id'] ORDER BY binlog_file, binlog_pos, i) = 1)
"""

PURCHASE_FUNNEL_SQL = ORDER_LINES + """
, acts AS (SELECT uid, itemid, evid, ts FROM event_log WHERE mid IS NOT NULL AND ts IS NOT NULL
), clicks AS (SELECT uid, itemid, min(ts) AS t FROM acts
              WHERE evid = 'clickItem' AND uid IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL
), carts AS (SELECT a.uid, a.itemid, min(a.ts) AS t FROM acts a JOIN clicks c ON a.uid = c.uid AND a.itemid = c.itemid
             WHERE a.evid = 'addCart' AND a.ts >= c.t GROUP BY ALL
), buys AS (SELECT DISTINCT c.uid, c.itemid FROM carts c JOIN lines l ON l.sku_id = c.itemid
            JOIN order_table o ON o.id = l.order_id AND o.user_id = c.uid
            WHERE epoch_ms(CAST(o.create_time AS TIMESTAMP)) >= c.t)
SELECT c.itemid AS sku_id, count(*) AS clicked, count(k.uid) AS carted, count(b.uid) AS bought
FROM clicks c LEFT JOIN carts k ON k.uid = c.uid AND k.itemid = c.itemid
LEFT JOIN buys b ON b.uid = c.uid AND b.itemid = c.itemid GROUP BY c.itemid
"""

BOUGHT_TOGETHER_SQL = ORDER_LINES + """
, held AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
), uses AS (SELECT sku_id, count(*) AS uses FROM held GROUP BY sku_id)
SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(a.uses) * any_value(b.uses)) AS lift
FROM held x JOIN held y ON x.order_id = y.order_id AND x.sku_id < y.sku_id
JOIN uses a ON a.sku_id = x.sku_id JOIN uses b ON b.sku_id = y.sku_id GROUP BY x.sku_id, y.sku_id
"""

BUYER_HISTORY_SQL = """
WITH images AS (
  SELECT binlog_file, binlog_pos, exec_ts, i, after_rows[i] AS image
  FROM (SELECT *, generate_subscripts(after_rows, 1) AS i
        FROM (SELECT DISTINCT ON (binlog_file, binlog_pos) * FROM change_log)
        WHERE entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name = 'user_info'
          AND event_type IN ('INSERT', 'UPDATE'))
), profiles AS (
  SELECT binlog_file, binlog_pos, i, exec_ts, image['user_id'] AS user_id, image['login_name'] AS login_name, image['user_gender'] AS user_gender,
         CASE WHEN regexp_full_match(image['user_age'], '[0-9]+') THEN TRY_CAST(image['user_age'] AS INTEGER) END AS user_age,
         CASE WHEN regexp_full_match(image['user_level'], '[0-9]+') THEN TRY_CAST(image['user_level'] AS INTEGER) END AS user_level
  FROM images WHERE image['user_id'] <> ''
), marked AS (
  SELECT *, row(login_name, user_gender, user_age, user_level)::VARCHAR AS profile,
         lag(row(login_name, user_gender, user_age, user_level)::VARCHAR) OVER (PARTITION BY user_id ORDER BY binlog_file, binlog_pos, i) AS before
  FROM profiles
), opened AS (SELECT * FROM marked WHERE before IS DISTINCT FROM profile)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, login_name, user_gender, user_age, user_level,
       exec_ts AS valid_from, lead(exec_ts) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY user_id ORDER BY binlog_file, binlog_pos, i)
"""


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    launched = ingest.valid_launches(read_table(spark, folder, "launch_msgs"))
    return audience.overlaps(stored(audience.segment_summaries(launched), "segments"))


def order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    made = orders.order_table(spark, folder, ["create_date", "province_id", "total_amount"])
    return revenue.amount_quantiles(stored(revenue.amount_summaries(made), "amounts"))
