WITH
--@include _log_records
disp AS (
  SELECT p.log_id, p.mid, p.is_new, p.page_id, p.ts, u.pos, u.d
  FROM pages p,
       LATERAL (SELECT CAST(i AS INTEGER) AS pos, json_extract(p.j, '$.displays[' || (i - 1) || ']') AS d
                FROM range(1, CAST(json_array_length(p.j, '$.displays') AS BIGINT) + 1) t(i)) u
  WHERE json_type(p.j, '$.displays') = 'ARRAY'
)
SELECT log_id, CASE WHEN is_start THEN 'start' ELSE 'page' END AS kind, 0 AS pos, mid, is_new,
       page_id, last_page_id, item, item_type, ts
FROM corrected
UNION ALL
SELECT log_id, 'display', pos, mid, is_new, page_id, NULL, json_extract_string(d, '$.item'),
       json_extract_string(d, '$.item_type'), ts
FROM disp
