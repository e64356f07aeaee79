searches AS (
  SELECT log_id, ts, lower(item) AS t FROM pages WHERE last_page_id = 'search' AND item IS NOT NULL
),
latin AS (
  SELECT log_id, ts, unnest(regexp_extract_all(t, '[a-z0-9]+')) AS keyword FROM searches
),
han_runs AS (
  SELECT log_id, ts, run_no, runs[run_no] AS run FROM (
    SELECT log_id, ts, regexp_extract_all(t, '\p{Han}+') AS runs FROM searches)
  , LATERAL (SELECT unnest(range(1, len(runs) + 1)) AS run_no)
),
han_hits AS (
  SELECT r.log_id, r.ts, r.run_no, w.word AS keyword
  FROM han_runs r
  JOIN (SELECT DISTINCT word FROM segment_words WHERE length(word) > 0) w
    ON strpos(r.run, w.word) > 0,
  LATERAL (SELECT unnest(range(1, length(r.run) - length(w.word) + 2)) AS s)
  WHERE substring(r.run, s, length(w.word)) = w.word
),
tokens AS (
  SELECT log_id, ts, keyword FROM latin
  UNION ALL SELECT log_id, ts, keyword FROM han_hits
  UNION ALL SELECT r.log_id, r.ts, r.run FROM han_runs r
    WHERE NOT EXISTS (SELECT 1 FROM han_hits h WHERE h.log_id = r.log_id AND h.run_no = r.run_no)
),
