SELECT table_name, check_name, hospital_id, measure_id, start_date, _batch_id, failing_column, failing_value
FROM $checked_rows JOIN $check_results USING (table_name, check_name)
WHERE offends AND result = 'fail'
