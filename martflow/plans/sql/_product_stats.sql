product_facts AS (
  SELECT r.table_name, CAST(r.data AS VARCHAR) AS data FROM routed r
  WHERE r.sink_type = 'kafka' AND r.type = 'insert'
    AND r.table_name IN ('favor_info', 'cart_info', 'comment_info', 'order_refund_info')
),
pm AS (
  SELECT ts, CAST(item AS BIGINT) AS sku_id, NULL AS id_kind, NULL::BIGINT AS oid,
         0 AS display_ct, 1 AS click_ct, 0 AS favor_ct, 0 AS cart_ct, 0 AS order_sku_num,
         0::DECIMAL(16,2) AS order_amount, 0::DECIMAL(16,2) AS payment_amount,
         0::DECIMAL(16,2) AS refund_amount, 0 AS comment_ct, 0 AS good_comment_ct
  FROM pages WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND regexp_full_match(item, '-?[0-9]+')
  UNION ALL
  SELECT p.ts, CAST(json_extract_string(d.value, '$.item') AS BIGINT), NULL, NULL,
         1, 0, 0, 0, 0, 0, 0, 0, 0, 0
  FROM pages p, json_each(p.j, '$.displays') d
  WHERE json_type(p.j, '$.displays') = 'ARRAY'
    AND json_extract_string(d.value, '$.item_type') = 'sku_id'
    AND regexp_full_match(json_extract_string(d.value, '$.item'), '-?[0-9]+')
  UNION ALL
  SELECT epoch_ms(try_strptime(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S')),
         CAST(json_extract(data, '$.sku_id') AS BIGINT),
         CASE WHEN table_name = 'order_refund_info' THEN 'refund' END,
         CASE WHEN table_name = 'order_refund_info' THEN CAST(json_extract(data, '$.order_id') AS BIGINT) END,
         0, 0, CASE WHEN table_name = 'favor_info' THEN 1 ELSE 0 END,
         CASE WHEN table_name = 'cart_info' THEN 1 ELSE 0 END, 0, 0, 0,
         CASE WHEN table_name = 'order_refund_info'
              THEN CAST(json_extract_string(data, '$.refund_amount') AS DECIMAL(16,2)) ELSE 0 END,
         CASE WHEN table_name = 'comment_info' THEN 1 ELSE 0 END,
         CASE WHEN table_name = 'comment_info' AND json_extract_string(data, '$.appraise') = '1201'
              THEN 1 ELSE 0 END
  FROM product_facts
  UNION ALL
  SELECT epoch_ms(strptime(create_time, '%Y-%m-%d %H:%M:%S')), sku_id, 'order', order_id,
         0, 0, 0, 0, sku_num, split_total_amount, 0, 0, 0, 0
  FROM wide
  UNION ALL
  SELECT epoch_ms(strptime(payment_create_time, '%Y-%m-%d %H:%M:%S')), sku_id, 'paid', order_id,
         0, 0, 0, 0, 0, 0, split_total_amount, 0, 0, 0
  FROM pay_wide
),
pm_valid AS (SELECT * FROM pm WHERE ts IS NOT NULL AND sku_id IS NOT NULL),
product_sums AS (
  SELECT ts - ts % 10000 AS w, sku_id,
         CAST(sum(display_ct) AS BIGINT) AS display_ct, CAST(sum(click_ct) AS BIGINT) AS click_ct,
         CAST(sum(favor_ct) AS BIGINT) AS favor_ct, CAST(sum(cart_ct) AS BIGINT) AS cart_ct,
         CAST(sum(order_sku_num) AS BIGINT) AS order_sku_num,
         CAST(sum(order_amount) AS DECIMAL(16,2)) AS order_amount,
         CAST(count(DISTINCT CASE WHEN id_kind = 'order' THEN oid END) AS BIGINT) AS order_ct,
         CAST(sum(payment_amount) AS DECIMAL(16,2)) AS payment_amount,
         CAST(count(DISTINCT CASE WHEN id_kind = 'paid' THEN oid END) AS BIGINT) AS paid_order_ct,
         CAST(count(DISTINCT CASE WHEN id_kind = 'refund' THEN oid END) AS BIGINT) AS refund_order_ct,
         CAST(sum(refund_amount) AS DECIMAL(16,2)) AS refund_amount,
         CAST(sum(comment_ct) AS BIGINT) AS comment_ct,
         CAST(sum(good_comment_ct) AS BIGINT) AS good_comment_ct, min(ts) AS ts
  FROM pm_valid GROUP BY ts - ts % 10000, sku_id
),
product_stats AS (
  SELECT strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
         strftime(make_timestamp((w + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
         x.sku_id, s.sku_name, CAST(s.price AS DECIMAL(16,2)) AS sku_price, s.spu_id, sp.spu_name,
         s.tm_id, tm.tm_name, s.category3_id, c3.name AS category3_name,
         display_ct, click_ct, favor_ct, cart_ct, order_sku_num, order_amount, order_ct,
         payment_amount, paid_order_ct, refund_order_ct, refund_amount, comment_ct, good_comment_ct,
         x.ts
  FROM product_sums x
  JOIN sku_info s ON s.id = x.sku_id
  JOIN spu_info sp ON sp.id = s.spu_id
  JOIN base_trademark tm ON tm.id = s.tm_id
  JOIN base_category3 c3 ON c3.id = s.category3_id
),
