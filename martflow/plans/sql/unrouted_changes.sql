WITH
--@include _changes
--@include _routing
x AS (SELECT 1)
SELECT change_id, database, table_name, type,
       CASE WHEN rule_op IS NULL OR rule_op = 'd' THEN 'no_rule' ELSE 'other_sink' END AS reason
FROM nondelete WHERE NOT routed
