-- Daily outcome counts per check from distinct audit rows.
WITH d AS (SELECT DISTINCT * FROM check_log)
SELECT check_name, run_at::DATE AS run_date,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT run_id) FILTER (WHERE status = 'fail') AS failed_runs,
    count(DISTINCT run_id) FILTER (WHERE status = 'error') AS errored_runs,
    coalesce(sum(failures), 0) AS total_failures
FROM d GROUP BY check_name, run_at::DATE
