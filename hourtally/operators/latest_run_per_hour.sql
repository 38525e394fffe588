-- Submissions and latest run per report hour (DuckDB).
WITH labelled AS (
  SELECT *, regexp_extract(input_dir, '^(?:.*/)?(?:[^/]*=)?(\d{4}-\d{1,2}-\d{1,2})/(?:[^/]*=)?(\d{1,2})/*$', ['d', 'h']) AS p
  FROM report_runs
), valid AS (
  SELECT *, strftime(TRY_CAST(strptime(p.d, '%Y-%m-%d') AS DATE), '%Y-%m-%d') || ' ' || lpad(p.h, 2, '0') || ':00:00.0' AS qtime
  FROM labelled WHERE p.d <> '' AND TRY_CAST(p.h AS INTEGER) <= 23 AND TRY_CAST(strptime(p.d, '%Y-%m-%d') AS DATE) IS NOT NULL
)
SELECT qtime, count(*) AS runs, count(*) - 1 AS reruns, timezone('UTC', min(submitted_at)) AS first_submitted_at,
  timezone('UTC', max(submitted_at)) AS last_submitted_at, arg_max(run_id, (submitted_at, run_id)) AS latest_run_id
FROM valid GROUP BY qtime
