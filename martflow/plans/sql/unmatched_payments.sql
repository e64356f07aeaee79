WITH
--@include _changes
--@include _trade
x AS (SELECT 1)
SELECT p.payment_id, p.order_id,
       CASE WHEN EXISTS (SELECT 1 FROM orders o WHERE o.id = p.order_id) THEN 'out_of_range'
            ELSE 'no_order' END AS reason
FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.id = p.order_id
                  AND o.order_ms BETWEEN epoch_ms(p.pay_time) - 900000 AND epoch_ms(p.pay_time) + 5000)
