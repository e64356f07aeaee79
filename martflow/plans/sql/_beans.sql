bean_parts AS (
  SELECT line_id, side, string_split(line, ',') AS p FROM bean_lines
),
beans AS (
  SELECT line_id, side, p[1] AS id, p[2] AS attr, CAST(p[3] AS BIGINT) AS ts FROM bean_parts
  WHERE len(p) = 3 AND regexp_full_match(p[3], '-?[0-9]+')
),
lefts AS (SELECT line_id AS left_line_id, id, attr AS name, ts AS left_ts FROM beans WHERE side = 'left'),
rights AS (SELECT line_id AS right_line_id, id, attr AS sex, ts AS right_ts FROM beans WHERE side = 'right'),
