WITH
--@include _log_records
--@include _changes
--@include _routing
--@include _trade
--@include _product_stats
g AS (
  SELECT tm_name, CAST(sum(order_amount) AS DECIMAL(16,2)) AS order_amount
  FROM product_stats WHERE CAST(stt AS DATE) = DATE '2026-03-04'
  GROUP BY tm_name 
)
SELECT CAST(rank AS INTEGER) AS rank, tm_name, order_amount FROM (
  SELECT *, row_number() OVER (ORDER BY order_amount DESC, tm_name ASC) AS rank FROM g)
WHERE rank <= 5
