WITH
--@include _log_records
--@include _changes
--@include _routing
--@include _trade
--@include _product_stats
x AS (SELECT 1)
SELECT CAST(COALESCE(sum(order_amount), 0) AS DECIMAL(16,2)) AS gmv
FROM product_stats WHERE CAST(stt AS DATE) = DATE '2026-03-04'
