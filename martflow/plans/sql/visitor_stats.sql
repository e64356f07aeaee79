WITH
--@include _log_records
--@include _visitor_stats
x AS (SELECT 1)
SELECT * FROM visitor_stats
