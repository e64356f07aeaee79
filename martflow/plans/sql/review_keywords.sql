WITH
--@include _changes
reviews AS (
  SELECT change_id, CAST(json_extract_string(after, '$.spu_id') AS BIGINT) AS spu_id,
         coalesce(json_extract_string(after, '$.appraise') = '1201', false) AS good,
         lower(json_extract_string(after, '$.comment_txt')) AS t
  FROM changes
  WHERE database = 'shopdb' AND table_name = 'comment_info' AND type = 'insert'
    AND regexp_full_match(json_extract_string(after, '$.spu_id'), '-?[0-9]+')
    AND json_extract_string(after, '$.comment_txt') IS NOT NULL
),
runs AS (
  SELECT change_id, unnest(regexp_extract_all(t, '\p{Han}+')) AS run FROM reviews
),
hits AS (
  SELECT r.change_id, r.run, w.word FROM (SELECT DISTINCT * FROM runs) r
  JOIN (SELECT DISTINCT word FROM lexicon WHERE length(word) > 0) w ON contains(r.run, w.word)
),
words AS (
  SELECT change_id, unnest(regexp_extract_all(t, '[a-z0-9]+')) AS keyword FROM reviews
  UNION SELECT change_id, word FROM hits
  UNION SELECT change_id, run FROM runs r
    WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.change_id = r.change_id AND h.run = r.run)
)
SELECT spu_id, keyword, count(*) AS review_ct, count(*) FILTER (WHERE good) AS good_ct
FROM words JOIN reviews USING (change_id) GROUP BY spu_id, keyword
