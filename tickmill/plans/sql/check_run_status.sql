-- Outcome of every logged check run from distinct audit rows.
WITH d AS (SELECT DISTINCT * FROM check_log)
SELECT run_id, run_at,
    count(DISTINCT check_name) AS checks,
    count(*) FILTER (WHERE kind = 'gate' AND status = 'fail') AS failed_gates,
    count(*) FILTER (WHERE status = 'error') AS errored_checks,
    count(*) FILTER (WHERE kind = 'signal' AND status <> 'pass') AS raised_signals,
    CASE WHEN count(*) FILTER (WHERE kind = 'gate' AND status <> 'pass') > 0 THEN 'failed' ELSE 'passed' END AS run_status
FROM d GROUP BY run_id, run_at
