-- Stored sort records read back (DuckDB).
SELECT row_id, key, value FROM sort_records
