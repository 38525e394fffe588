-- The request table without tokens and addresses of visitors who opted out (DuckDB).
WITH gone AS (
  SELECT DISTINCT lex_id FROM request_log WHERE lex_id <> '' AND substr(us_privacy, 3, 1) IN ('Y', 'y')
), marked AS (
  SELECT *, lex_id IN (SELECT lex_id FROM gone) OR substr(us_privacy, 3, 1) IN ('Y', 'y') AS purge FROM request_log
)
SELECT * EXCLUDE (purge) REPLACE (
  CASE WHEN purge AND lex_id IS NOT NULL THEN '' ELSE lex_id END AS lex_id,
  CASE WHEN purge AND ip_address IS NOT NULL THEN '' ELSE ip_address END AS ip_address)
FROM marked
