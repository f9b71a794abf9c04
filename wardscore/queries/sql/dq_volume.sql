SELECT table_name, _batch_id, count(*) AS n_rows,
    lag(n_rows) OVER (PARTITION BY table_name ORDER BY _batch_id) AS previous_rows,
    (n_rows - previous_rows) / previous_rows AS change_ratio,
    'WARN' AS severity,
    if(10 * abs(n_rows - previous_rows) > previous_rows, 'warn', 'pass') AS result
FROM $raw_facility_rows
GROUP BY table_name, _batch_id
