by_hour AS (
  SELECT CAST(hour(CAST(stt AS TIMESTAMP)) AS INTEGER) AS hr, CAST(sum(uv_ct) AS BIGINT) AS uv_ct,
         CAST(sum(pv_ct) AS BIGINT) AS pv_ct, CAST(sum(uj_ct) AS BIGINT) AS uj_ct,
         CAST(COALESCE(sum(CASE WHEN is_new = '1' THEN uv_ct END), 0) AS BIGINT) AS new_uv
  FROM visitor_stats WHERE CAST(stt AS DATE) = DATE '2026-03-04'
  GROUP BY hour(CAST(stt AS TIMESTAMP))
),
