log_raw AS (
  SELECT log_id, arrived_at, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS j
  FROM log_lines
),
log_parsed AS (
  SELECT log_id, arrived_at, value, j,
         json_extract_string(j, '$.common.mid') AS mid,
         CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(trunc(CAST(json_extract(j, '$.ts') AS DOUBLE)) AS BIGINT) END AS ts
  FROM log_raw
),
records AS (
  SELECT log_id, arrived_at, value, j, mid, ts,
         json_extract_string(j, '$.common.is_new') AS raw_is_new,
         json_extract_string(j, '$.common.vc') AS vc,
         json_extract_string(j, '$.common.ch') AS ch,
         json_extract_string(j, '$.common.ar') AS ar,
         COALESCE(json_type(j, '$.start'), 'NULL') <> 'NULL' AS is_start,
         json_extract_string(j, '$.page.page_id') AS page_id,
         json_extract_string(j, '$.page.last_page_id') AS last_page_id,
         json_extract_string(j, '$.page.item') AS item,
         json_extract_string(j, '$.page.item_type') AS item_type,
         CASE WHEN json_type(j, '$.page.during_time') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(j, '$.page.during_time') AS BIGINT) END AS during_time
  FROM log_parsed
  WHERE j IS NOT NULL AND mid IS NOT NULL AND ts IS NOT NULL
),
first_claims AS (
  SELECT log_id FROM (
    SELECT log_id, row_number() OVER (PARTITION BY mid ORDER BY ts, log_id) AS rn
    FROM records WHERE raw_is_new = '1') WHERE rn = 1
),
corrected AS (
  SELECT r.*,
         CASE WHEN r.raw_is_new = '1' AND f.log_id IS NULL THEN '0' ELSE r.raw_is_new END AS is_new
  FROM records r LEFT JOIN first_claims f ON r.log_id = f.log_id
),
pages AS (
  SELECT *, last_page_id IS NULL AS is_entry FROM corrected WHERE NOT is_start
),
