SELECT replace(table_name, 'bronze_', '') AS source, _batch_id, count(*) AS n_rows
FROM $raw_facility_rows
GROUP BY ALL
