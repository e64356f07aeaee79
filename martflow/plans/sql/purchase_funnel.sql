WITH
--@include _log_records
--@include _changes
--@include _trade
acts AS (
  SELECT 1 AS step, TRY_CAST(json_extract_string(j, '$.common.uid') AS BIGINT) AS user_id, ts // 1000 AS s
  FROM pages WHERE page_id = 'good_detail'
  UNION ALL
  SELECT 2, TRY_CAST(json_extract_string(after, '$.user_id') AS BIGINT),
         epoch_ms(try_strptime(json_extract_string(after, '$.create_time'), '%Y-%m-%d %H:%M:%S')) // 1000
  FROM changes WHERE database = 'shopdb' AND table_name = 'cart_info' AND type = 'insert'
  UNION ALL SELECT 3, user_id, order_ms // 1000 FROM orders
  UNION ALL SELECT 4, user_id, epoch_ms(pay_time) // 1000 FROM payments
),
a AS (SELECT DISTINCT step, user_id, s, s // 86400 AS d FROM acts WHERE user_id IS NOT NULL AND s IS NOT NULL),
r1 AS (SELECT user_id, d, min(s) AS s FROM a WHERE step = 1 GROUP BY ALL),
r2 AS (SELECT a.user_id, a.d, min(a.s) AS s FROM a JOIN r1 r ON a.user_id = r.user_id AND a.d = r.d AND a.s >= r.s WHERE step = 2 GROUP BY ALL),
r3 AS (SELECT a.user_id, a.d, min(a.s) AS s FROM a JOIN r2 r ON a.user_id = r.user_id AND a.d = r.d AND a.s >= r.s WHERE step = 3 GROUP BY ALL),
r4 AS (SELECT a.user_id, a.d, min(a.s) AS s FROM a JOIN r3 r ON a.user_id = r.user_id AND a.d = r.d AND a.s >= r.s WHERE step = 4 GROUP BY ALL),
r AS (SELECT 1 AS step, * FROM r1 UNION ALL SELECT 2, * FROM r2 UNION ALL SELECT 3, * FROM r3 UNION ALL SELECT 4, * FROM r4),
names AS (SELECT * FROM (VALUES (1, 'view'), (2, 'cart'), (3, 'order'), (4, 'pay')) v(step, action))
SELECT DATE '1970-01-01' + CAST(days.d AS INTEGER) AS dt, n.step, n.action, count(r.user_id) AS users
FROM (SELECT DISTINCT d FROM r1) days CROSS JOIN names n LEFT JOIN r ON r.d = days.d AND r.step = n.step
GROUP BY ALL
