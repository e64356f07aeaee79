WITH
--@include _beans
x AS (SELECT 1)
SELECT l.left_line_id, r.right_line_id, COALESCE(l.id, r.id) AS id, l.name, r.sex
FROM lefts l FULL JOIN rights r ON l.id = r.id
