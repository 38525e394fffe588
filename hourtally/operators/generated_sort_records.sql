-- One generated record for each row of the record table (DuckDB).
SELECT i AS row_id, unhex(substr(md5(CAST(i AS VARCHAR)), 1, 20)) AS key, encode(lpad(CAST(i AS VARCHAR), 90, '0')) AS value
FROM range((SELECT count(*) FROM sort_records)) AS r(i)
