WITH runs AS (
    SELECT table_name, regexp_replace(check_name, '^pk_(not_null|unique)[(]', 'pk(') AS check_name, batch_id,
        bool_or(result <> 'pass') AS is_bad, max(rows_failed) FILTER (result <> 'pass') AS rows_failed
    FROM dq_run_log
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_bad) OVER in_order AS passes_before, lead(batch_id) OVER in_order AS next_run
    FROM runs
    WINDOW in_order AS (PARTITION BY table_name, check_name ORDER BY batch_id)
)
SELECT table_name, check_name, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
    count(*) AS n_runs, max(rows_failed) AS max_rows_failed,
    last(next_run ORDER BY batch_id) AS recovered_batch_id
FROM numbered
WHERE is_bad
GROUP BY table_name, check_name, passes_before
