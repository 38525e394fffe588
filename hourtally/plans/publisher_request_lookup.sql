-- One publisher's requests over a span of folder hours (DuckDB).
SELECT * FROM request_log
WHERE pid = '4417' AND date_utc || ' ' || hour_utc BETWEEN '2026-03-14 18' AND '2026-03-16 05'
