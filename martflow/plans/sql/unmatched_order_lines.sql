WITH
--@include _changes
--@include _trade
x AS (SELECT 1)
SELECT l.detail_id, l.order_id,
       (SELECT min(CAST((l.line_ms - o.order_ms) / 1000 AS INTEGER)) FROM orders o WHERE o.id = l.order_id) AS offset_s
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.id = l.order_id
                  AND l.line_ms BETWEEN o.order_ms - 5000 AND o.order_ms + 5000)
