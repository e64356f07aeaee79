SELECT source_table, operate_type, sink_type, sink_table, sink_columns,
       COALESCE(sink_pk, 'id') AS sink_pk, sink_extend
FROM (SELECT *, row_number() OVER (PARTITION BY source_table, operate_type
                                   ORDER BY ts DESC, rule_seq DESC) AS rn FROM table_process)
WHERE rn = 1 AND op <> 'd'
