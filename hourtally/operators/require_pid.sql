-- Request rows with a non-blank pid (DuckDB).
SELECT * FROM request_log WHERE NOT (pid IS NULL OR regexp_matches(pid, '^[\x00-\x20]*$'))
