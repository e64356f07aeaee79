WITH
--@include _log_records
--@include _visitor_stats
--@include _search_tokens
--@include _changes
--@include _routing
--@include _trade
--@include _product_stats
--@include _province_stats
kstats AS (
  SELECT strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt
  FROM tokens GROUP BY ts - ts % 10000, keyword
),
all_rows AS (
  SELECT 'visitor_stats' AS table_name, stt FROM visitor_stats
  UNION ALL SELECT 'product_stats', stt FROM product_stats
  UNION ALL SELECT 'province_stats', stt FROM province_stats
  UNION ALL SELECT 'keyword_stats', stt FROM kstats
)
SELECT table_name, CAST(stt AS DATE) AS dt, count(*) AS row_count FROM all_rows
GROUP BY table_name, CAST(stt AS DATE)
