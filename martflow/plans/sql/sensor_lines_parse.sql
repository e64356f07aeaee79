WITH
--@include _sensors
x AS (SELECT 1)
SELECT line_id, sensor_id, ts, vc FROM readings
