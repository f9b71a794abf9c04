SELECT _batch_id, nullif(trim(measure_id, ' '), '') AS measure_id,
    count(*) AS n_rows,
    count(*) FILTER (NOT is_parsed) AS rows_failed,
    count(*) FILTER (is_withheld) AS n_suppressed,
    rows_failed / n_rows AS null_rate,
    if(100 * rows_failed > 15 * n_rows, 'fail', 'pass') AS result
FROM $raw_values
WHERE column_name = 'predicted_readmission_rate'
GROUP BY 1, 2
