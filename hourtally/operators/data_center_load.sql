-- Rows and bounced rows per folder hour, data centre and host (DuckDB).
SELECT date_utc, hour_utc, data_center, host_name, count(*) AS rows,
  CAST(sum(CASE WHEN req_filter_reasons = 'BOUNCE' THEN 1 ELSE 0 END) AS BIGINT) AS bounced
FROM request_log GROUP BY 1, 2, 3, 4
