SELECT batch_id, table_name, check_name, severity, result, rows_failed
FROM dq_run_log
ORDER BY run_ts DESC, batch_id DESC, table_name, check_name, severity, result, rows_failed
LIMIT 50
