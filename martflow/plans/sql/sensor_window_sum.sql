WITH
--@include _sensors
x AS (SELECT 1)
SELECT sensor_id, make_timestamp((ts - ts % 5000) * 1000) AS window_start,
       make_timestamp((ts - ts % 5000 + 5000) * 1000) AS window_end, sum(vc) AS vc_sum
FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL AND NOT isnan(vc)
GROUP BY sensor_id, ts - ts % 5000
