WITH
--@include _log_records
e AS (
  SELECT log_id, mid, CAST(make_timestamp(ts * 1000) AS DATE) AS visit_date, ts,
         row_number() OVER (PARTITION BY mid, CAST(make_timestamp(ts * 1000) AS DATE)
                            ORDER BY ts, log_id) AS rn
  FROM pages WHERE is_entry
)
SELECT log_id, mid, visit_date, ts FROM e WHERE rn = 1
