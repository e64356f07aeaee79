WITH
--@include _log_records
--@include _visitor_stats
--@include _by_hour
x AS (SELECT 1)
SELECT * FROM by_hour ORDER BY hr
