-- Request rows that pass the report's filter (DuckDB).
SELECT * FROM request_log
WHERE req_filter_reasons IS NOT NULL AND req_filter_reasons <> 'BOUNCE'
  AND NOT (pid IS NULL OR regexp_matches(pid, '^[\x00-\x20]*$'))
