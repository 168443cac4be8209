"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state,
over views named after the input tables.  Tests run each next to its Spark job.

The rolling-window and coupon-window statements are the brute-force forms: every
launch or event is copied into each window that contains it, which the Spark jobs
avoid.
"""

# Valid launches: distinct messages of the subscribed topics whose payload is a
# JSON object with a string "mid" and an integer "ts".
VALID_LAUNCHES = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, part_no, msg_offset) topic, part_no, msg_offset, arrival_ts, payload
  FROM launch_msgs WHERE regexp_full_match(topic, 'SHOP_STARTUP.*')
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
  FROM msgs
), valid_launches AS (
  SELECT topic, part_no, msg_offset, arrival_ts,
         j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.appid' AS appid, j->>'$.area' AS area,
         j->>'$.os' AS os, j->>'$.ch' AS ch, j->>'$.type' AS type, j->>'$.vs' AS vs,
         TRY_CAST(j->>'$.ts' AS BIGINT) AS ts,
         epoch_ms(TRY_CAST(j->>'$.ts' AS BIGINT)) AS event_time,
         CAST(DATE '1970-01-01' + CAST(floor(TRY_CAST(j->>'$.ts' AS BIGINT) / 86400000.0) AS INTEGER) AS DATE) AS log_date,
         lpad(CAST(CAST(floor(TRY_CAST(j->>'$.ts' AS BIGINT) / 3600000.0) AS BIGINT) % 24 AS VARCHAR), 2, '0') AS log_hour
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j, '$.mid') = 'VARCHAR' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
), first_launch AS (
  SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, topic, part_no, msg_offset) AS rn
    FROM valid_launches) WHERE rn = 1
)
"""

LAUNCH_REJECTS_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, part_no, msg_offset) topic, part_no, msg_offset, payload
  FROM launch_msgs WHERE regexp_full_match(topic, 'SHOP_STARTUP.*')
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
  FROM msgs
)
SELECT topic, part_no, msg_offset, payload,
       CASE WHEN j IS NULL THEN 'bad_json'
            WHEN coalesce(json_type(j, '$.mid'), '') <> 'VARCHAR' THEN 'missing_mid'
            ELSE 'bad_ts' END AS reason
FROM parsed
WHERE j IS NULL OR coalesce(json_type(j, '$.mid'), '') <> 'VARCHAR'
   OR coalesce(json_type(j, '$.ts'), '') NOT IN ('BIGINT', 'UBIGINT')
"""

INGEST_LAUNCHES_SQL = VALID_LAUNCHES + """
SELECT topic, part_no, msg_offset, mid, uid, appid, area, os, ch, type, vs, ts, event_time, log_date, log_hour
FROM valid_launches
"""

FIRST_LAUNCH_SQL = VALID_LAUNCHES + "SELECT * FROM first_launch"

DAU_TOTAL_SQL = VALID_LAUNCHES + """
SELECT log_date, count(*) AS dau FROM first_launch GROUP BY log_date
"""

DAU_HOURLY_SQL = VALID_LAUNCHES + """
SELECT log_date, log_hour, count(*) AS dau FROM first_launch GROUP BY log_date, log_hour
"""

NEW_DEVICES_SQL = VALID_LAUNCHES + """
SELECT log_date, count(*) AS new_devices
FROM (SELECT mid, min(log_date) AS log_date FROM valid_launches GROUP BY mid) GROUP BY log_date
"""

NEW_ACCOUNTS_SQL = VALID_LAUNCHES + """
SELECT log_date, count(*) AS new_accounts
FROM (SELECT uid, min(log_date) AS log_date FROM valid_launches WHERE uid IS NOT NULL GROUP BY uid)
GROUP BY log_date
"""

LAUNCH_ACTIVITY_SQL = VALID_LAUNCHES + """
SELECT log_date, count(*) AS launches, count(DISTINCT mid) AS devices FROM valid_launches GROUP BY log_date
"""

LAUNCH_ACTIVITY_HOURLY_SQL = VALID_LAUNCHES + """
SELECT log_date, log_hour, count(*) AS launches, count(DISTINCT mid) AS devices
FROM valid_launches GROUP BY log_date, log_hour
"""

SEEN_DEVICES_SQL = VALID_LAUNCHES + "SELECT DISTINCT log_date, mid FROM valid_launches"

# Brute force: each launch in the 360 one-hour windows (10 s slide) containing it.
ROLLING_UNIQUE_DEVICES_SQL = VALID_LAUNCHES + """
, spread AS (
  SELECT mid, (CAST(floor(ts / 10000.0) AS BIGINT) - k) * 10000 AS window_start
  FROM valid_launches, range(0, 360) AS r(k)
)
SELECT window_start, window_start + 3600000 AS window_end, count(DISTINCT mid) AS cnt
FROM spread GROUP BY window_start
"""

WINDOW_REPORT_SQL = VALID_LAUNCHES + """
, spread AS (
  SELECT mid, (CAST(floor(ts / 10000.0) AS BIGINT) - k) * 10000 AS window_start
  FROM valid_launches, range(0, 360) AS r(k)
)
SELECT window_start,
       'window [' || window_start || ',' || (window_start + 3600000) || '] is triggered. cnt: ' || count(DISTINCT mid) AS line
FROM spread GROUP BY window_start
"""

# Events with a device and a time, each message once; every event in the 60
# five-minute windows (5 s slide) containing it.
COUPON_WINDOWS = """
WITH ev AS (
  SELECT DISTINCT ON (topic, part_no, msg_offset) * FROM event_log WHERE mid IS NOT NULL AND ts IS NOT NULL
), spread AS (
  SELECT ev.*, (CAST(floor(ts / 5000.0) AS BIGINT) - k) * 5000 AS ws FROM ev, range(0, 60) AS r(k)
), windows AS (
  SELECT mid, ws,
         list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
         list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))) AS item_ids,
         list(evid ORDER BY ts, topic, part_no, msg_offset) FILTER (WHERE evid IS NOT NULL) AS events,
         bool_or(coalesce(evid = 'clickItem', false)) AS browsed
  FROM spread GROUP BY mid, ws
)
"""

COUPON_EVIDENCE_SQL = COUPON_WINDOWS + """
SELECT mid, epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end,
       coalesce(uids, []) AS uids, coalesce(item_ids, []) AS item_ids, coalesce(events, []) AS events, browsed
FROM windows
"""

COUPON_ALERTS_SQL = COUPON_WINDOWS + """
SELECT mid, epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end,
       coalesce(uids, []) AS uids, coalesce(item_ids, []) AS item_ids, coalesce(events, []) AS events,
       ws + 300000 AS ts
FROM windows WHERE len(coalesce(uids, [])) >= 3 AND NOT browsed
"""

ALERTS_PER_MINUTE_SQL = COUPON_WINDOWS + """
, alerts AS (
  SELECT mid, coalesce(uids, []) AS uids, coalesce(item_ids, []) AS item_ids, coalesce(events, []) AS events,
         ws + 300000 AS ts, mid || strftime(epoch_ms(ws + 300000), '%Y-%m-%d %H:%M') AS doc_id
  FROM windows WHERE len(coalesce(uids, [])) >= 3 AND NOT browsed
)
SELECT doc_id, arg_max(mid, ts) AS mid, arg_max(uids, ts) AS uids, arg_max(item_ids, ts) AS item_ids,
       arg_max(events, ts) AS events, max(ts) AS ts, CAST(epoch_ms(max(ts)) AS DATE) AS alert_date
FROM alerts GROUP BY doc_id
"""

# --- change log ------------------------------------------------------------------

ORDER_IMAGES = """
WITH images AS (
  SELECT binlog_file, binlog_pos, exec_ts, i - 1 AS row_index, after_rows[i] AS image
  FROM (SELECT *, generate_subscripts(after_rows, 1) AS i FROM change_log
        WHERE entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name = 'order_info'
          AND event_type = 'INSERT')
), orders AS (
  SELECT binlog_file, binlog_pos, row_index, image['id'] AS id, image['province_id'] AS province_id,
         image['user_id'] AS user_id, CAST(image['total_amount'] AS DECIMAL(18,2)) AS total_amount,
         image['create_time'] AS create_time,
         CAST(substr(image['create_time'], 1, 10) AS DATE) AS create_date,
         substr(image['create_time'], 12, 2) AS create_hour
  FROM images
  WHERE coalesce(image['id'], '') <> ''
    AND regexp_full_match(coalesce(image['total_amount'], ''), '-?[0-9]+(\\.[0-9]{0,2})?')
    AND regexp_full_match(coalesce(image['create_time'], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL
), order_table AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY binlog_file, binlog_pos, row_index) AS rn
                 FROM orders) WHERE rn = 1
)
"""

GMV_TOTAL_SQL = ORDER_IMAGES + """
SELECT create_date, CAST(sum(total_amount) AS DECIMAL(28,2)) AS gmv, count(*) AS orders
FROM order_table GROUP BY create_date
"""

GMV_HOURLY_SQL = ORDER_IMAGES + """
SELECT create_date, create_hour, CAST(sum(total_amount) AS DECIMAL(28,2)) AS gmv, count(*) AS orders
FROM order_table GROUP BY create_date, create_hour
"""

SALES_BY_REGION_SQL = ORDER_IMAGES + """
SELECT o.province_id, p.name, o.orders, o.revenue FROM (
  SELECT province_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
  FROM order_table GROUP BY province_id) o LEFT JOIN province p ON p.province_id = o.province_id
"""

CDC_RULE_EXPANSION_SQL = """
SELECT DISTINCT table_name, upper(trim(t)) AS event_type, topic
FROM (SELECT table_name, topic, unnest(string_split(types, ',')) AS t FROM cdc_rules)
WHERE upper(trim(t)) <> ''
"""

CDC_ROW_ENTRIES_SQL = """
SELECT * FROM change_log
WHERE entry_type = 'ROWDATA' AND regexp_full_match(database_name || '.' || table_name, 'shop\\..*')
"""

CDC_MONITORED_CHANGES_SQL = """
WITH rules AS (""" + CDC_RULE_EXPANSION_SQL + """)
SELECT c.* FROM change_log c
WHERE c.entry_type = 'ROWDATA' AND regexp_full_match(c.database_name || '.' || c.table_name, 'shop\\..*')
  AND EXISTS (SELECT 1 FROM rules r WHERE r.table_name = c.table_name AND r.event_type = c.event_type)
"""

UNSEEN_LAUNCHES_SQL = VALID_LAUNCHES + """
, seen AS (
  SELECT DISTINCT log_date, mid FROM valid_launches WHERE arrival_ts < TIMESTAMPTZ '2024-05-09 00:00:00+00'
)
SELECT v.topic, v.part_no, v.msg_offset, v.mid, v.uid, v.appid, v.area, v.os, v.ch, v.type, v.vs, v.ts,
       v.event_time, v.log_date, v.log_hour
FROM valid_launches v
WHERE v.arrival_ts >= TIMESTAMPTZ '2024-05-09 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.log_date = v.log_date AND s.mid = v.mid)
"""

DAU_CUMULATIVE_SQL = VALID_LAUNCHES + """
, hourly AS (SELECT log_date, log_hour, count(*) AS dau FROM first_launch GROUP BY log_date, log_hour),
grid AS (
  SELECT d.log_date, lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour
  FROM (SELECT DISTINCT log_date FROM hourly) d, range(0, 24) AS r(h)
)
SELECT g.log_date, g.log_hour,
       CAST(sum(coalesce(h.dau, 0)) OVER (PARTITION BY g.log_date ORDER BY g.log_hour) AS BIGINT) AS cum_dau
FROM grid g LEFT JOIN hourly h ON h.log_date = g.log_date AND h.log_hour = g.log_hour
"""

_IMAGES = """
WITH images AS (
  SELECT binlog_file, binlog_pos, i - 1 AS row_index, after_rows[i] AS image
  FROM (SELECT *, generate_subscripts(after_rows, 1) AS i FROM change_log
        WHERE entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name = '{table}'
          AND event_type IN ({types}))
)
"""

CDC_LATEST_USERS_SQL = _IMAGES.format(table="user_info", types="'INSERT', 'UPDATE'") + """
SELECT image['user_id'] AS user_id, image['login_name'] AS login_name, image['user_gender'] AS user_gender,
       CASE WHEN regexp_full_match(coalesce(image['user_age'], ''), '[0-9]+') THEN TRY_CAST(image['user_age'] AS INTEGER) END AS user_age,
       CASE WHEN regexp_full_match(coalesce(image['user_level'], ''), '[0-9]+') THEN TRY_CAST(image['user_level'] AS INTEGER) END AS user_level
FROM (SELECT *, row_number() OVER (PARTITION BY image['user_id'] ORDER BY binlog_file DESC, binlog_pos DESC, row_index DESC) AS rn
      FROM images WHERE coalesce(image['user_id'], '') <> '')
WHERE rn = 1
"""

CAPTURED_ORDER_LINES_SQL = _IMAGES.format(table="order_detail", types="'INSERT'") + """
SELECT image['id'] AS order_detail_id, image['order_id'] AS order_id, image['sku_id'] AS sku_id,
       image['sku_name'] AS sku_name, image['sku_tm_id'] AS sku_tm_id,
       CASE WHEN regexp_full_match(coalesce(image['sku_price'], ''), '-?[0-9]+(\\.[0-9]{0,2})?')
            THEN TRY_CAST(image['sku_price'] AS DECIMAL(18,2)) END AS sku_price,
       CASE WHEN regexp_full_match(coalesce(image['sku_num'], ''), '[0-9]+') THEN TRY_CAST(image['sku_num'] AS BIGINT) END AS sku_num,
       image['create_time'] AS create_time
FROM (SELECT *, row_number() OVER (PARTITION BY image['id'] ORDER BY binlog_file, binlog_pos, row_index) AS rn
      FROM images WHERE coalesce(image['id'], '') <> '')
WHERE rn = 1
"""
