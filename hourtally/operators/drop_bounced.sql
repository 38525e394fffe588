-- Request rows whose reason is present and not exactly 'BOUNCE' (DuckDB).
SELECT * FROM request_log WHERE req_filter_reasons IS NOT NULL AND req_filter_reasons <> 'BOUNCE'
