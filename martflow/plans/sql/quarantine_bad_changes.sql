WITH
--@include _changes
x AS (SELECT 1)
SELECT change_id, topic, value FROM chg_json WHERE value IS NOT NULL AND v IS NULL
