WITH
--@include _changes
--@include _trade
held AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
pairs AS (
  SELECT a.sku_id, b.sku_id AS partner_sku_id, count(*) AS order_ct
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL
)
SELECT sku_id, CAST(row_number() OVER (PARTITION BY sku_id ORDER BY order_ct DESC, partner_sku_id) AS INTEGER) AS rank,
       partner_sku_id, order_ct
FROM pairs QUALIFY rank <= 10
