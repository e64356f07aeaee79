WITH
--@include _log_records
--@include _visitor_stats
day_rows AS (
  SELECT CASE WHEN is_new = '1' THEN 'new' ELSE 'old' END AS side, * FROM visitor_stats
  WHERE CAST(stt AS DATE) = DATE '2026-03-04'
),
sides AS (
  SELECT s.side, CAST(COALESCE(sum(uv_ct), 0) AS BIGINT) AS uv_ct, CAST(COALESCE(sum(pv_ct), 0) AS BIGINT) AS pv_ct,
         CAST(COALESCE(sum(sv_ct), 0) AS BIGINT) AS sv_ct, CAST(COALESCE(sum(uj_ct), 0) AS BIGINT) AS uj_ct,
         CAST(COALESCE(sum(dur_sum), 0) AS BIGINT) AS dur_sum
  FROM (VALUES ('new'), ('old')) s(side) LEFT JOIN day_rows d ON d.side = s.side GROUP BY s.side
),
--@include _visit_rates
m AS (
  SELECT side, 1 AS i, 'uv' AS metric, CAST(uv_ct AS DECIMAL(20,2)) AS v FROM rated
  UNION ALL SELECT side, 2, 'pv', CAST(pv_ct AS DECIMAL(20,2)) FROM rated
  UNION ALL SELECT side, 3, 'bounce_rate', CAST(bounce_rate AS DECIMAL(20,2)) FROM rated
  UNION ALL SELECT side, 4, 'avg_duration_s', CAST(avg_duration_s AS DECIMAL(20,2)) FROM rated
  UNION ALL SELECT side, 5, 'avg_pages', CAST(avg_pages AS DECIMAL(20,2)) FROM rated
)
SELECT metric, max(CASE WHEN side = 'new' THEN v END) AS new_value,
       max(CASE WHEN side = 'old' THEN v END) AS old_value
FROM m GROUP BY i, metric ORDER BY i
