WITH
--@include _changes
x AS (SELECT 1)
SELECT change_id, ts, database, table_name, type, before, after FROM changes
