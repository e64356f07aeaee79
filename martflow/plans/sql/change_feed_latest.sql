WITH
--@include _changes
x AS (SELECT 1)
SELECT change_id, ts, table_name, type FROM changes
WHERE database IN ('shopdb') AND table_name IN ('order_info', 'payment_info', 'activity_info')
  AND op IS DISTINCT FROM 'r'
