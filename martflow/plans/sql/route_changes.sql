WITH
--@include _changes
--@include _routing
x AS (SELECT 1)
SELECT change_id, sink_type, sink_table, CAST(data AS VARCHAR) AS data FROM routed
