-- Request rows that landed more than once (DuckDB).
SELECT *, count(*) AS copies FROM request_log GROUP BY ALL HAVING count(*) >= 2
