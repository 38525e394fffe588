-- Request rows the report's filter drops, with the first rule that drops them (DuckDB).
SELECT * FROM (
  SELECT *,
    CASE WHEN req_filter_reasons IS NULL THEN 'null_reason'
         WHEN req_filter_reasons = 'BOUNCE' THEN 'bounce'
         WHEN pid IS NULL OR regexp_matches(pid, '^[\x00-\x20]*$') THEN 'blank_pid' END AS reject_reason
  FROM request_log
) WHERE reject_reason IS NOT NULL
