-- Raw browser values, their normalised name and row count (DuckDB).
SELECT browser AS browser_raw,
  CASE lower(regexp_replace(browser, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
    WHEN 'chrome' THEN 'Chrome' WHEN 'safari' THEN 'Safari' WHEN 'firefox' THEN 'Firefox'
    WHEN 'edge' THEN 'Edge' WHEN 'opera' THEN 'Opera' WHEN 'ie' THEN 'IE' ELSE 'Other' END AS browser,
  count(*) AS requests
FROM request_log GROUP BY 1
