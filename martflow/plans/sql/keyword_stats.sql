WITH
--@include _log_records
--@include _search_tokens
x AS (SELECT 1)
SELECT keyword, count(*) AS ct, 'search' AS source,
       strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ts - ts % 10000 + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       epoch_ms(now()) AS ts
FROM tokens GROUP BY ts - ts % 10000, keyword
