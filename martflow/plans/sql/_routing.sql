rule_at AS (
  SELECT c.change_id, r.op AS rule_op, r.sink_type, r.sink_table, r.sink_columns
  FROM changes c JOIN table_process r
    ON r.source_table = c.table_name AND r.operate_type = c.type AND r.ts <= c.ts
  QUALIFY row_number() OVER (PARTITION BY c.change_id ORDER BY r.ts DESC, r.rule_seq DESC) = 1
),
nondelete AS (
  SELECT c.*, a.rule_op, a.sink_type, a.sink_table, a.sink_columns,
         a.rule_op IS NOT NULL AND a.rule_op <> 'd' AND a.sink_type IN ('kafka', 'hbase') AS routed
  FROM changes c LEFT JOIN rule_at a ON a.change_id = c.change_id
  WHERE c.type IS DISTINCT FROM 'delete'
),
routed AS (
  SELECT n.*, COALESCE((
      SELECT json_group_object(k, json_extract(CAST(n.after AS JSON), '$."' || k || '"'))
      FROM unnest(json_keys(CAST(n.after AS JSON))) t(k)
      WHERE list_contains(string_split(n.sink_columns, ','), k)), '{}') AS data
  FROM nondelete n WHERE routed
),
