-- Failed or errored checks of the latest run (greatest run_at, then greatest run_id).
WITH latest AS (
    SELECT run_id FROM check_log ORDER BY run_at DESC, run_id DESC LIMIT 1
)
SELECT DISTINCT run_id, run_at, check_name, model, kind, failures, status
FROM check_log
WHERE run_id = (SELECT run_id FROM latest) AND status IN ('fail', 'error')
