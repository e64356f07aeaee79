WITH
--@include _log_records
--@include _search_tokens
kstats AS (
  SELECT keyword, count(*) AS ct, 'search' AS source,
         strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt
  FROM tokens GROUP BY ts - ts % 10000, keyword
),
g AS (
  SELECT keyword,
         CAST(sum(ct * CASE upper(source) WHEN 'SEARCH' THEN 10 WHEN 'ORDER' THEN 3 WHEN 'CART' THEN 2
                                          WHEN 'CLICK' THEN 1 ELSE 0 END) AS BIGINT) AS ct,
         sum(ct) AS raw
  FROM kstats WHERE CAST(stt AS DATE) = DATE '2026-03-04' GROUP BY keyword
)
SELECT CAST(rank AS INTEGER) AS rank, keyword, ct FROM (
  SELECT *, row_number() OVER (ORDER BY raw DESC, keyword ASC) AS rank FROM g) WHERE rank <= 20
