WITH
--@include _beans
x AS (SELECT 1)
SELECT l.left_line_id, r.right_line_id, l.id, l.name, r.sex, l.left_ts, r.right_ts
FROM lefts l JOIN rights r ON l.id = r.id AND r.right_ts BETWEEN l.left_ts - 5 AND l.left_ts + 5
