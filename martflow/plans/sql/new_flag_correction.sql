WITH
--@include _log_records
x AS (SELECT 1)
SELECT log_id, mid, raw_is_new, is_new FROM corrected
