WITH
--@include _changes
--@include _trade
x AS (SELECT 1)
SELECT l.detail_id, l.order_id, l.sku_id, l.sku_name, l.order_price, l.sku_num, j.order_status, j.create_time,
       strftime(strptime(j.create_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS create_date, j.coupon_reduce_amount,
       j.activity_reduce_amount, j.original_total_amount, j.feight_fee, j.total_amount, j.user_id,
       l.split_activity_amount, l.split_coupon_amount, l.split_total_amount
FROM lines l LEFT JOIN joined j USING (detail_id)
