visits AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, CAST(make_timestamp(ts * 1000) AS DATE)
                                 ORDER BY ts, log_id) AS rn
    FROM pages WHERE is_entry) WHERE rn = 1
),
nxt AS (
  SELECT *, lead(ts) OVER (PARTITION BY mid ORDER BY ts, log_id) AS next_ts,
            lead(is_entry) OVER (PARTITION BY mid ORDER BY ts, log_id) AS next_entry
  FROM pages
),
bounced AS (
  SELECT * FROM nxt WHERE is_entry AND (next_ts IS NULL OR next_entry OR next_ts - ts >= 10000)
),
measures AS (
  SELECT vc, ch, ar, is_new, ts, 0 AS uv, 1 AS pv, CASE WHEN is_entry THEN 1 ELSE 0 END AS sv, 0 AS uj,
         COALESCE(during_time, 0) AS dur FROM pages
  UNION ALL SELECT vc, ch, ar, is_new, ts, 1, 0, 0, 0, 0 FROM visits
  UNION ALL SELECT vc, ch, ar, is_new, ts, 0, 0, 0, 1, 0 FROM bounced
),
visitor_stats AS (
SELECT strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ts - ts % 10000 + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       vc, ch, ar, is_new,
       CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(pv) AS BIGINT) AS pv_ct,
       CAST(sum(sv) AS BIGINT) AS sv_ct, CAST(sum(uj) AS BIGINT) AS uj_ct,
       CAST(sum(dur) AS BIGINT) AS dur_sum, min(ts) AS ts
FROM measures
GROUP BY ts - ts % 10000, vc, ch, ar, is_new
),
