province_stats AS (
  SELECT strftime(make_timestamp(w * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
         strftime(make_timestamp((w + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
         province_id, province_name, province_area_code, province_iso_code, province_3166_2_code,
         CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS order_amount,
         CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, epoch_ms(now()) AS ts
  FROM (SELECT *, epoch_ms(strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS t,
               epoch_ms(strptime(create_time, '%Y-%m-%d %H:%M:%S'))
                 - epoch_ms(strptime(create_time, '%Y-%m-%d %H:%M:%S')) % 10000 AS w FROM wide)
  GROUP BY w, province_id, province_name, province_area_code, province_iso_code, province_3166_2_code
),
