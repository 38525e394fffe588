-- Visitors shared by every two publishers (DuckDB).
WITH audience AS (
  SELECT DISTINCT pid, lex_id
  FROM request_log
  WHERE req_filter_reasons IS NOT NULL AND req_filter_reasons <> 'BOUNCE'
    AND NOT (pid IS NULL OR regexp_matches(pid, '^[\x00-\x20]*$')) AND lex_id <> ''
), sizes AS (
  SELECT pid, count(*) AS visitors FROM audience GROUP BY pid
), shared AS (
  SELECT a.pid AS pid_a, b.pid AS pid_b, count(*) AS shared_visitors
  FROM audience a JOIN audience b ON a.lex_id = b.lex_id AND a.pid < b.pid
  GROUP BY ALL
)
SELECT pid_a, pid_b, a.visitors AS visitors_a, b.visitors AS visitors_b, shared_visitors,
  shared_visitors / (a.visitors + b.visitors - shared_visitors) AS overlap
FROM shared JOIN sizes a ON a.pid = pid_a JOIN sizes b ON b.pid = pid_b
