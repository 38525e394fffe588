-- Landing folders with their last two path segments after '=' and the hour label (DuckDB).
WITH dirs AS (SELECT DISTINCT dir, regexp_replace(dir, '/+$', '') AS t FROM request_lines),
parts AS (
  SELECT dir,
    CASE WHEN regexp_matches(t, '(?:^|/)([^/]*)/([^/]*)$')
         THEN regexp_extract(regexp_extract(t, '(?:^|/)([^/]*)/([^/]*)$', 1), '([^=]*)$', 1) END AS date_part,
    CASE WHEN regexp_matches(t, '(?:^|/)([^/]*)/([^/]*)$')
         THEN regexp_extract(regexp_extract(t, '(?:^|/)([^/]*)/([^/]*)$', 2), '([^=]*)$', 1) END AS hour_part
  FROM dirs
)
SELECT dir, date_part, hour_part,
  CASE WHEN regexp_matches(date_part || ' ' || hour_part, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}$')
        AND TRY_CAST(hour_part AS INTEGER) <= 23 AND try_strptime(date_part, '%Y-%m-%d') IS NOT NULL
       THEN strftime(try_strptime(date_part, '%Y-%m-%d'), '%Y-%m-%d') || ' ' || lpad(hour_part, 2, '0') || ':00:00.0'
  END AS qtime
FROM parts
