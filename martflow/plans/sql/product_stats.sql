WITH
--@include _log_records
--@include _changes
--@include _routing
--@include _trade
--@include _product_stats
x AS (SELECT 1)
SELECT * FROM product_stats
