-- Rows per folder hour by hours between folder hour and event hour (DuckDB).
SELECT date_utc, hour_utc,
  CAST(CASE WHEN regexp_matches(utc_time, '^[0-9]{13}$') THEN
    CAST((CAST(date_utc AS DATE) - DATE '1970-01-01') AS BIGINT) * 24 + CAST(hour_utc AS BIGINT) - CAST(utc_time AS BIGINT) // 3600000
  END AS INTEGER) AS lag_hours,
  count(*) AS rows
FROM request_log GROUP BY 1, 2, 3
