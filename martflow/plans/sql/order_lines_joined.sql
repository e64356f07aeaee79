WITH
--@include _changes
--@include _trade
x AS (SELECT 1)
SELECT detail_id, order_id, sku_id, sku_num, order_price, split_total_amount, user_id, province_id,
       create_time, offset_s FROM joined
