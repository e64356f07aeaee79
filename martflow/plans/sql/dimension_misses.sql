WITH
--@include _changes
--@include _trade
m AS (
  SELECT j.detail_id, concat_ws(',',
           CASE WHEN u.id IS NULL THEN 'user' END,
           CASE WHEN p.id IS NULL THEN 'province' END,
           CASE WHEN s.id IS NULL THEN 'sku' END,
           CASE WHEN s.id IS NOT NULL AND sp.id IS NULL THEN 'spu' END,
           CASE WHEN s.id IS NOT NULL AND tm.id IS NULL THEN 'trademark' END,
           CASE WHEN s.id IS NOT NULL AND c3.id IS NULL THEN 'category3' END) AS missing
  FROM joined j
  LEFT JOIN user_info u ON u.id = j.user_id
  LEFT JOIN base_province p ON p.id = j.province_id
  LEFT JOIN sku_info s ON s.id = j.sku_id
  LEFT JOIN spu_info sp ON sp.id = s.spu_id
  LEFT JOIN base_trademark tm ON tm.id = s.tm_id
  LEFT JOIN base_category3 c3 ON c3.id = s.category3_id
)
SELECT detail_id, missing FROM m WHERE missing <> ''
