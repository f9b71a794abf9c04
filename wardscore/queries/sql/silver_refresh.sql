WITH first_run AS (
    WITH bronze_hospital_general AS (FROM bronze_hospital_general WHERE _ingest_ts < '2024-01-01'),
        bronze_readmissions AS (FROM bronze_readmissions WHERE _ingest_ts < '2024-01-01'),
        bronze_hcahps AS (FROM bronze_hcahps WHERE _ingest_ts < '2024-01-01'),
        bronze_timely_care AS (FROM bronze_timely_care WHERE _ingest_ts < '2024-01-01')
    SELECT table_name, hospital_id, concat(measure_id, '|', start_date) AS rest_of_key, true AS was_stored
    FROM $curated_rows
),
second_run AS (
    SELECT table_name, hospital_id, concat(measure_id, '|', start_date) AS rest_of_key, true AS was_merged
    FROM $curated_rows
),
merged AS (FROM first_run FULL JOIN second_run USING (table_name, hospital_id, rest_of_key))
SELECT table_name,
    count(was_stored) AS rows_before,
    count(was_merged) FILTER (was_stored IS NULL) AS inserted,
    count(was_merged) FILTER (was_stored) AS updated,
    count(was_stored) FILTER (was_merged IS NULL) AS kept,
    count(hospital_id) AS rows_after,
    count(hospital_id) FILTER (
        hospital_id NOT IN (SELECT hospital_id FROM merged WHERE table_name = 'silver_hospital')
    ) AS rows_without_state
FROM $curated_keys LEFT JOIN merged USING (table_name)
GROUP BY table_name
