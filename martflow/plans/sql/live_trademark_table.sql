WITH
--@include _changes
events AS (
  SELECT id, tm_name, logo_url, 0 AS layer, NULL::TIMESTAMPTZ AS ts, NULL::BIGINT AS change_id,
         false AS deleted
  FROM base_trademark
  UNION ALL
  SELECT CASE WHEN type = 'delete' THEN CAST(json_extract(before, '$.id') AS BIGINT)
              ELSE CAST(json_extract(after, '$.id') AS BIGINT) END,
         json_extract_string(after, '$.tm_name'), json_extract_string(after, '$.logo_url'),
         1, ts, change_id, type = 'delete'
  FROM changes WHERE database = 'shopdb' AND table_name = 'base_trademark'
)
SELECT id, tm_name, logo_url FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY layer DESC, ts DESC, change_id DESC) AS rn
  FROM events WHERE id IS NOT NULL)
WHERE rn = 1 AND NOT deleted
