SELECT '20240901T000000' AS batch_id, TIMESTAMP '2024-09-01' AS run_ts, *
FROM $check_results
WHERE table_name <> 'silver_hospital'
