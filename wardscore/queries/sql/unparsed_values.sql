SELECT table_name, column_name, raw_value, count(*) AS n_rows,
    min(_batch_id) AS first_batch_id, max(_batch_id) AS last_batch_id
FROM $raw_values
WHERE NOT is_withheld AND NOT is_parsed
GROUP BY ALL
