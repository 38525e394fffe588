-- Change in kept requests against the previous hour per pid (DuckDB).
WITH enriched AS (
WITH kept AS (
  SELECT *,
         regexp_replace(partner_uids_count, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t,
         (req_filter_reasons IS NULL OR regexp_matches(req_filter_reasons, '^[\x00-\x20]*$')) AS blank_reason
  FROM request_log
  WHERE req_filter_reasons IS NOT NULL AND req_filter_reasons <> 'BOUNCE'
    AND NOT (pid IS NULL OR regexp_matches(pid, '^[\x00-\x20]*$'))
), parts AS (
  SELECT *, regexp_extract(t, '^([+-]?)', 1) AS sgn, regexp_extract(t, '^[+-]?0*(\d*)', 1) AS dig,
         TRY_CAST(t AS DOUBLE) AS dbl
  FROM kept
), num AS (
  SELECT *,
    CASE
      WHEN regexp_matches(t, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN
        CASE WHEN length(dig) = 0 THEN 0
             WHEN length(dig) <= 10 AND TRY_CAST(sgn || dig AS BIGINT) BETWEEN -2147483648 AND 2147483647
               THEN CAST(TRY_CAST(sgn || dig AS BIGINT) AS INTEGER) END
      WHEN regexp_matches(t, '^[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+$') THEN
        CASE WHEN dbl > -2147483649 AND dbl < 2147483648 THEN CAST(trunc(dbl) AS INTEGER) END
    END AS n
  FROM parts
)
SELECT utc_time, pid, root_domain, lex_id, ip_address, us_privacy, dnt,
  CASE WHEN partner_uids_count IS NULL THEN 0 ELSE n END AS partner_uids_count,
  CASE WHEN blank_reason AND n IS NULL THEN NULL WHEN blank_reason AND n > 0 THEN 1 ELSE 0 END AS response_count,
  req_filter_reasons,
  CAST(blank_reason AS INTEGER) AS req_filter_reasons_count,
  country, region, device_type AS device,
  CASE lower(regexp_replace(browser, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
    WHEN 'chrome' THEN 'Chrome' WHEN 'safari' THEN 'Safari' WHEN 'firefox' THEN 'Firefox'
    WHEN 'edge' THEN 'Edge' WHEN 'opera' THEN 'Opera' WHEN 'ie' THEN 'IE' ELSE 'Other' END AS browser,
  browser_version,
  CASE WHEN has_cookie IS NULL OR regexp_matches(has_cookie, '^[\x00-\x20]*$') THEN 'U'
       WHEN lower(has_cookie) = 'true' THEN 'C' WHEN lower(has_cookie) = 'false' THEN 'CL' END AS cookie_state,
  source,
  date_utc || ' ' || hour_utc || ':00:00.0' AS qtime
FROM num
), hourly AS (
  SELECT pid, CAST((CAST(substr(qtime, 1, 10) AS DATE) - DATE '1970-01-01') AS BIGINT) * 24 + CAST(substr(qtime, 12, 2) AS BIGINT) AS h,
    req_filter_reasons_count, response_count
  FROM enriched
), counts AS (
  SELECT pid, h, count(*) AS requests, CAST(sum(req_filter_reasons_count) AS BIGINT) AS eligible,
    CAST(coalesce(sum(response_count), 0) AS BIGINT) AS responses
  FROM hourly GROUP BY pid, h
), grid AS (
  SELECT p.pid, unnest(range((SELECT min(h) FROM counts), (SELECT max(h) FROM counts) + 1)) AS h
  FROM (SELECT DISTINCT pid FROM counts) p
), series AS (
  SELECT g.pid, strftime(TIMESTAMP '1970-01-01' + g.h * INTERVAL 1 HOUR, '%Y-%m-%d %H') || ':00:00.0' AS qtime, g.h,
    coalesce(c.requests, 0) AS requests, coalesce(c.eligible, 0) AS eligible, coalesce(c.responses, 0) AS responses
  FROM grid g LEFT JOIN counts c ON g.pid = c.pid AND g.h = c.h
)
SELECT pid, qtime, requests, prev_requests, requests - prev_requests AS change,
  CASE WHEN prev_requests <> 0 THEN CAST(requests - prev_requests AS DOUBLE) / prev_requests END AS pct_change
FROM (SELECT *, lag(requests) OVER (PARTITION BY pid ORDER BY h) AS prev_requests FROM series)
