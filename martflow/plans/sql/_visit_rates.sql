rated AS (
  SELECT *,
    CASE WHEN uv_ct = 0 OR sv_ct = 0 THEN 0::DECIMAL(10,2)
         ELSE CAST(round(CAST(uj_ct AS DECIMAL(38,10)) * 100 / sv_ct, 2) AS DECIMAL(10,2)) END AS bounce_rate,
    CASE WHEN uv_ct = 0 OR sv_ct = 0 THEN 0::DECIMAL(10,1)
         ELSE CAST(round(round(CAST(dur_sum AS DECIMAL(38,10)) / sv_ct, 0) / 1000, 1) AS DECIMAL(10,1)) END AS avg_duration_s,
    CASE WHEN uv_ct = 0 OR sv_ct = 0 THEN 0::DECIMAL(10,2)
         ELSE CAST(round(CAST(pv_ct AS DECIMAL(38,10)) / sv_ct, 2) AS DECIMAL(10,2)) END AS avg_pages
  FROM sides
),
