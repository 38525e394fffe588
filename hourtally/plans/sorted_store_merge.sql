-- Every record with the number of records that have a smaller key (DuckDB).
SELECT rank() OVER (ORDER BY key) - 1 AS rank, row_id, key, value FROM sort_records
