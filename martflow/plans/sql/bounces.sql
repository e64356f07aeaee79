WITH
--@include _log_records
n AS (
  SELECT log_id, mid, ts, is_entry,
         lead(ts) OVER (PARTITION BY mid ORDER BY ts, log_id) AS next_ts,
         lead(is_entry) OVER (PARTITION BY mid ORDER BY ts, log_id) AS next_entry
  FROM pages
)
SELECT log_id, mid, ts FROM n
WHERE is_entry AND (next_ts IS NULL OR next_entry OR next_ts - ts >= 10000)
