WITH
--@include _log_records
--@include _visitor_stats
--@include _by_hour
x AS (SELECT 1)
SELECT lpad(CAST(h.hr AS VARCHAR), 2, '0') AS hr, COALESCE(b.uv_ct, 0) AS uv,
       COALESCE(b.pv_ct, 0) AS pv, COALESCE(b.new_uv, 0) AS new_uv
FROM (SELECT CAST(range AS INTEGER) AS hr FROM range(24)) h LEFT JOIN by_hour b ON b.hr = h.hr
ORDER BY h.hr
