WITH
--@include _changes
--@include _trade
--@include _province_stats
x AS (SELECT 1)
SELECT * FROM province_stats
