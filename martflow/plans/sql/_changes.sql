chg_one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM db_changes) WHERE rn = 1
),
chg_json AS (
  SELECT change_id, topic, ts, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS v
  FROM chg_one
),
changes AS (
  SELECT change_id, ts, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
         CASE json_extract_string(v, '$.op') WHEN 'c' THEN 'insert' WHEN 'r' THEN 'insert'
              WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END AS type,
         json_extract_string(v, '$.op') AS op,
         CASE WHEN json_type(v, '$.before') = 'OBJECT' THEN CAST(json_extract(v, '$.before') AS VARCHAR)
              ELSE '{}' END AS before,
         CASE WHEN json_type(v, '$.after') = 'OBJECT' THEN CAST(json_extract(v, '$.after') AS VARCHAR)
              ELSE '{}' END AS after
  FROM chg_json WHERE v IS NOT NULL
),
