-- Records in ascending unsigned key order with their 0-based position; equal keys by row id (DuckDB).
SELECT CAST(row_number() OVER (ORDER BY key, row_id) - 1 AS BIGINT) AS position, row_id, key, value
FROM sort_records
