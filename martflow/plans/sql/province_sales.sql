WITH
--@include _changes
--@include _trade
--@include _province_stats
x AS (SELECT 1)
SELECT province_id, province_name, CAST(sum(order_amount) AS DECIMAL(16,2)) AS order_amount
FROM province_stats WHERE CAST(stt AS DATE) = DATE '2026-03-04'
GROUP BY province_id, province_name
