WITH
--@include _log_records
--@include _search_tokens
x AS (SELECT 1)
SELECT log_id, keyword, count(*) AS n FROM tokens GROUP BY log_id, keyword
