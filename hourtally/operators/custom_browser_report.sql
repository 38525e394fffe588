-- The hourly report with browsers lower-cased instead of normalised (DuckDB).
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
  lower(browser) AS browser,
  browser_version,
  CASE WHEN has_cookie IS NULL OR regexp_matches(has_cookie, '^[\x00-\x20]*$') THEN 'U'
       WHEN lower(has_cookie) = 'true' THEN 'C' WHEN lower(has_cookie) = 'false' THEN 'CL' END AS cookie_state,
  source,
  date_utc || ' ' || hour_utc || ':00:00.0' AS qtime
FROM num

), visitors AS (
  SELECT qtime, pid, root_domain, lex_id, country, device, browser, cookie_state, source, req_filter_reasons,
    count(utc_time) AS total_requests, sum(req_filter_reasons_count) AS total_eligible_requests,
    sum(response_count) AS total_responses, max(partner_uids_count) AS uniq_partner_ids,
    sum(partner_uids_count) AS total_partner_uids_count
  FROM enriched GROUP BY ALL
)
SELECT qtime, pid, root_domain, country, device, browser, cookie_state, source, req_filter_reasons,
  CAST(sum(total_requests) AS BIGINT) AS total_requests,
  CAST(sum(total_eligible_requests) AS BIGINT) AS total_eligible_requests,
  CAST(sum(total_responses) AS BIGINT) AS total_responses,
  CAST(sum(uniq_partner_ids) AS BIGINT) AS uniq_partner_ids,
  CAST(sum(total_partner_uids_count) AS BIGINT) AS total_partner_uids_count
FROM visitors
GROUP BY ALL
