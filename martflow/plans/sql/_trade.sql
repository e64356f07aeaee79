orders AS (
  SELECT change_id, ts AS change_ts,
         CAST(json_extract(after, '$.id') AS BIGINT) AS id,
         CAST(json_extract(after, '$.user_id') AS BIGINT) AS user_id,
         CAST(json_extract(after, '$.province_id') AS BIGINT) AS province_id,
         json_extract_string(after, '$.order_status') AS order_status,
         CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(16,2)) AS total_amount,
         CAST(json_extract_string(after, '$.activity_reduce_amount') AS DECIMAL(16,2)) AS activity_reduce_amount,
         CAST(json_extract_string(after, '$.coupon_reduce_amount') AS DECIMAL(16,2)) AS coupon_reduce_amount,
         CAST(json_extract_string(after, '$.original_total_amount') AS DECIMAL(16,2)) AS original_total_amount,
         CAST(json_extract_string(after, '$.feight_fee') AS DECIMAL(16,2)) AS feight_fee,
         json_extract_string(after, '$.create_time') AS create_time,
         epoch_ms(try_strptime(json_extract_string(after, '$.create_time'), '%Y-%m-%d %H:%M:%S')) AS order_ms
  FROM changes WHERE database = 'shopdb' AND table_name = 'order_info' AND type = 'insert'
),
lines AS (
  SELECT change_id,
         CAST(json_extract(after, '$.id') AS BIGINT) AS detail_id,
         CAST(json_extract(after, '$.order_id') AS BIGINT) AS order_id,
         CAST(json_extract(after, '$.sku_id') AS BIGINT) AS sku_id,
         json_extract_string(after, '$.sku_name') AS sku_name,
         CAST(json_extract_string(after, '$.order_price') AS DECIMAL(16,2)) AS order_price,
         CAST(json_extract(after, '$.sku_num') AS BIGINT) AS sku_num,
         CAST(json_extract_string(after, '$.split_total_amount') AS DECIMAL(16,2)) AS split_total_amount,
         CAST(json_extract_string(after, '$.split_activity_amount') AS DECIMAL(16,2)) AS split_activity_amount,
         CAST(json_extract_string(after, '$.split_coupon_amount') AS DECIMAL(16,2)) AS split_coupon_amount,
         epoch_ms(try_strptime(json_extract_string(after, '$.create_time'), '%Y-%m-%d %H:%M:%S')) AS line_ms
  FROM changes WHERE database = 'shopdb' AND table_name = 'order_detail' AND type = 'insert'
),
payments AS (
  SELECT change_id,
         CAST(json_extract(after, '$.id') AS BIGINT) AS payment_id,
         CAST(json_extract(after, '$.order_id') AS BIGINT) AS order_id,
         CAST(json_extract(after, '$.user_id') AS BIGINT) AS user_id,
         CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(16,2)) AS total_amount,
         json_extract_string(after, '$.payment_type') AS payment_type,
         json_extract_string(after, '$.subject') AS subject,
         json_extract_string(after, '$.callback_time') AS callback_time,
         COALESCE(CAST(try_strptime(json_extract_string(after, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP),
                  CAST(timezone('UTC', ts) AS TIMESTAMP)) AS pay_time
  FROM changes WHERE database = 'shopdb' AND table_name = 'payment_info' AND type = 'insert'
),
joined AS (
  SELECT l.detail_id, l.order_id, l.sku_id, l.sku_num, l.order_price, l.split_total_amount,
         l.split_activity_amount, l.split_coupon_amount, l.sku_name,
         o.user_id, o.province_id, o.create_time, o.order_status, o.total_amount,
         o.activity_reduce_amount, o.coupon_reduce_amount, o.original_total_amount, o.feight_fee,
         CAST((l.line_ms - o.order_ms) / 1000 AS INTEGER) AS offset_s
  FROM lines l JOIN orders o ON l.order_id = o.id
  WHERE l.line_ms BETWEEN o.order_ms - 5000 AND o.order_ms + 5000
),
wide AS (
  SELECT j.detail_id, j.order_id, j.sku_id, j.order_price, j.sku_num, j.sku_name, j.province_id,
         j.order_status, j.user_id, j.total_amount, j.activity_reduce_amount, j.coupon_reduce_amount,
         j.original_total_amount, j.feight_fee, CAST(NULL AS DECIMAL(16,2)) AS split_feight_fee,
         j.split_activity_amount, j.split_coupon_amount, j.split_total_amount,
         CAST(NULL AS VARCHAR) AS expire_time, j.create_time, CAST(NULL AS VARCHAR) AS operate_time,
         strftime(strptime(j.create_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS create_date,
         strftime(strptime(j.create_time, '%Y-%m-%d %H:%M:%S'), '%H') AS create_hour,
         p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
         p.iso_3166_2 AS province_3166_2_code,
         CAST(trunc((DATE '2026-03-09' - CAST(try_strptime(u.birthday, '%Y-%m-%d') AS DATE)) / 365) AS INTEGER) AS user_age,
         u.gender AS user_gender, s.spu_id, s.tm_id, s.category3_id, sp.spu_name, tm.tm_name,
         c3.name AS category3_name
  FROM joined j
  JOIN user_info u ON u.id = j.user_id
  JOIN base_province p ON p.id = j.province_id
  JOIN sku_info s ON s.id = j.sku_id
  JOIN spu_info sp ON sp.id = s.spu_id
  JOIN base_trademark tm ON tm.id = s.tm_id
  JOIN base_category3 c3 ON c3.id = s.category3_id
),
pay_wide AS (
  SELECT p.payment_id, p.subject, p.payment_type, strftime(p.pay_time, '%Y-%m-%d %H:%M:%S') AS payment_create_time,
         p.callback_time, w.detail_id, w.order_id, w.sku_id, w.order_price, w.sku_num, w.sku_name,
         w.province_id, w.order_status, p.user_id, p.total_amount, w.activity_reduce_amount,
         w.coupon_reduce_amount, w.original_total_amount, w.feight_fee, w.split_feight_fee,
         w.split_activity_amount, w.split_coupon_amount, w.split_total_amount,
         w.create_time AS order_create_time, w.province_name, w.province_area_code,
         w.province_iso_code, w.province_3166_2_code, w.user_age, w.user_gender, w.spu_id, w.tm_id,
         w.category3_id, w.spu_name, w.tm_name, w.category3_name
  FROM payments p JOIN wide w ON w.order_id = p.order_id
  WHERE epoch_ms(strptime(w.create_time, '%Y-%m-%d %H:%M:%S'))
        BETWEEN epoch_ms(p.pay_time) - 900000 AND epoch_ms(p.pay_time) + 5000
),
