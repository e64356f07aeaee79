WITH
--@include _log_records
m AS (
  SELECT log_id, mid, ts,
         max(ts) OVER (ORDER BY arrived_at, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 14000 AS mark
  FROM records
)
SELECT log_id, mid, ts, mark - ts AS lateness_ms FROM m WHERE mark IS NOT NULL AND ts < mark
