-- Each run's date and hour parts of its input folder and the hour label (DuckDB).
WITH parts AS (
  SELECT run_id, input_dir,
    regexp_extract(regexp_replace(input_dir, '/+$', ''), '(?:^|/)([^/]*)/([^/]*)$', ['d', 'h']) AS seg
  FROM report_runs
), named AS (
  SELECT run_id, input_dir,
    CASE WHEN seg.d IS NOT NULL AND regexp_matches(regexp_replace(input_dir, '/+$', ''), '(?:^|/)([^/]*)/([^/]*)$')
         THEN regexp_extract(seg.d, '([^=]*)$', 1) END AS date_part,
    CASE WHEN seg.h IS NOT NULL AND regexp_matches(regexp_replace(input_dir, '/+$', ''), '(?:^|/)([^/]*)/([^/]*)$')
         THEN regexp_extract(seg.h, '([^=]*)$', 1) END AS hour_part
  FROM parts
), labelled AS (
  SELECT *,
    CASE WHEN regexp_matches(date_part || ' ' || hour_part, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}$')
          AND TRY_CAST(hour_part AS INTEGER) <= 23
          AND try_strptime(date_part, '%Y-%m-%d') IS NOT NULL
         THEN strftime(try_strptime(date_part, '%Y-%m-%d'), '%Y-%m-%d') || ' ' || lpad(hour_part, 2, '0') || ':00:00.0'
    END AS qtime
  FROM named
)
SELECT run_id, input_dir, date_part, hour_part, qtime, qtime IS NOT NULL AS valid FROM labelled
