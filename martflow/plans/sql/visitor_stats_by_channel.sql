WITH
--@include _log_records
--@include _visitor_stats
x AS (SELECT 1)
SELECT ch, vc, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct, CAST(sum(sv_ct) AS BIGINT) AS sv_ct,
       CAST(sum(uj_ct) AS BIGINT) AS uj_ct, CAST(sum(dur_sum) AS BIGINT) AS dur_sum
FROM visitor_stats WHERE CAST(stt AS DATE) = DATE '2026-03-04' GROUP BY ch, vc
