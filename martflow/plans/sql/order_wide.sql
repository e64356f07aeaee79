WITH
--@include _changes
--@include _trade
x AS (SELECT 1)
SELECT * FROM wide
