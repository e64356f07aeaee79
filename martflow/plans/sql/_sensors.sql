sensor_parts AS (
  SELECT line_id, string_split(line, ',') AS p FROM sensor_lines
),
readings AS (
  SELECT line_id,
         CASE WHEN len(p) >= 1 AND p[1] <> '' THEN p[1] END AS sensor_id,
         CASE WHEN len(p) >= 2 AND regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ts,
         CASE WHEN len(p) >= 3 THEN TRY_CAST(p[3] AS DOUBLE) END AS vc
  FROM sensor_parts
),
