SELECT batch_id,
    count(DISTINCT (table_name, check_name)) AS n_checks,
    count(DISTINCT (table_name, check_name)) FILTER (severity = 'HARD' AND result = 'fail') AS hard_failures,
    count(DISTINCT (table_name, check_name)) FILTER (severity = 'SOFT' AND result = 'fail') AS soft_failures,
    count(DISTINCT (table_name, check_name)) FILTER (result = 'warn') AS warnings,
    hard_failures > 0 AS is_blocked,
    max(run_ts) AS last_run_ts
FROM dq_run_log
GROUP BY batch_id
