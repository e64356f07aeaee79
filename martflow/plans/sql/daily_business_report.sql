WITH
--@include _log_records
--@include _changes
--@include _trade
facts AS (
  SELECT CAST(make_timestamp(ts * 1000) + INTERVAL 8 HOUR AS DATE) AS dt, 'page' AS kind,
         CASE WHEN is_entry THEN mid END AS who, NULL::DECIMAL(16,2) AS amount FROM pages
  UNION ALL SELECT CAST(strptime(create_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 8 HOUR AS DATE), 'order',
         CAST(order_id AS VARCHAR), split_total_amount FROM wide
  UNION ALL SELECT CAST(strptime(payment_create_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 8 HOUR AS DATE), 'paid',
         CAST(order_id AS VARCHAR), split_total_amount FROM pay_wide
  UNION ALL SELECT CAST(try_strptime(json_extract_string(after, '$.create_time'), '%Y-%m-%d %H:%M:%S') + INTERVAL 8 HOUR AS DATE),
         'refund', NULL, CAST(json_extract_string(after, '$.refund_amount') AS DECIMAL(16,2))
  FROM changes WHERE database = 'shopdb' AND table_name = 'order_refund_info' AND type = 'insert'
)
SELECT dt, count(DISTINCT who) FILTER (kind = 'page') AS uv, count(*) FILTER (kind = 'page') AS pv,
       count(DISTINCT who) FILTER (kind = 'order') AS order_ct,
       CAST(coalesce(sum(amount) FILTER (kind = 'order'), 0) AS DECIMAL(16,2)) AS order_amount,
       count(DISTINCT who) FILTER (kind = 'paid') AS paid_order_ct,
       CAST(coalesce(sum(amount) FILTER (kind = 'paid'), 0) AS DECIMAL(16,2)) AS paid_amount,
       count(*) FILTER (kind = 'refund') AS refund_ct,
       CAST(coalesce(sum(amount) FILTER (kind = 'refund'), 0) AS DECIMAL(16,2)) AS refund_amount
FROM facts WHERE dt IS NOT NULL GROUP BY dt
