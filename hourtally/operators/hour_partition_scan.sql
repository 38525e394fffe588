-- One hour of the request table by its folder values (DuckDB).
SELECT * FROM request_log WHERE date_utc = '2026-03-15' AND hour_utc = '07'
