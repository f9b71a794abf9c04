-- All twenty-two checks of one attempt to publish, and the rows that it serves unless a HARD one fails.
WITH failed AS (SELECT table_name, check_name, count(*) AS n FROM $dq_failed_rows GROUP BY ALL),
checks AS (
    SELECT * EXCLUDE (n), coalesce(n, 0) AS failed_rows_stored
    FROM $dq_failure_samples LEFT JOIN failed USING (table_name, check_name)
    UNION ALL
    SELECT table_name, 'volume(_batch_id)', 'WARN', coalesce(arg_max(result, _batch_id), 'pass'), 0, 0, NULL, 0
    FROM (SELECT unnest(['bronze_hospital_general', 'bronze_readmissions', 'bronze_hcahps', 'bronze_timely_care']))
        AS raw (table_name)
    LEFT JOIN $dq_volume USING (table_name)
    GROUP BY table_name
)
SELECT * EXCLUDE (blocked),
    if(blocked, 0, (SELECT count(*) FROM $silver_hospital)) AS benchmark_rows,
    if(blocked, 0, (SELECT count(*) FROM $silver_readmission_measure)) AS trend_rows
FROM (SELECT *, bool_or(severity = 'HARD' AND result = 'fail') OVER () AS blocked FROM checks)
