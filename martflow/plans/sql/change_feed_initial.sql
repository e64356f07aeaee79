WITH
--@include _changes
x AS (SELECT 1)
SELECT change_id, ts, table_name, type, op IS NOT DISTINCT FROM 'r' AS is_snapshot FROM changes
WHERE database IN ('shopdb') AND table_name IN ('order_info', 'payment_info', 'activity_info')
