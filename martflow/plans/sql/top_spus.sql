WITH
--@include _log_records
--@include _changes
--@include _routing
--@include _trade
--@include _product_stats
g AS (
  SELECT spu_id, spu_name, CAST(sum(order_amount) AS DECIMAL(16,2)) AS order_amount, CAST(sum(order_ct) AS BIGINT) AS order_ct
  FROM product_stats WHERE CAST(stt AS DATE) = DATE '2026-03-04'
  GROUP BY spu_id, spu_name HAVING sum(order_amount) > 0
)
SELECT CAST(rank AS INTEGER) AS rank, spu_id, spu_name, order_amount, order_ct FROM (
  SELECT *, row_number() OVER (ORDER BY order_amount DESC, spu_id ASC) AS rank FROM g)
WHERE rank <= 10
