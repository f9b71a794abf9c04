SELECT table_name, check_name, severity, result, rows_failed,
    count(DISTINCT hospital_id) AS n_hospitals,
    array_to_string(min(DISTINCT hospital_id, 5), ',') AS sample_failures
FROM $check_results LEFT JOIN $dq_failed_rows USING (table_name, check_name)
GROUP BY ALL
