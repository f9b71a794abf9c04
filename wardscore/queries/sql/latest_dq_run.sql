SELECT run_ts, batch_id, table_name, check_name, severity, result, rows_failed, detail
FROM dq_run_log
QUALIFY batch_id = max(batch_id) OVER ()
ORDER BY severity DESC, result, table_name, check_name, run_ts, rows_failed, detail
