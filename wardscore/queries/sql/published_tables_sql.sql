-- A merge deletes nothing, so the second run keeps the hospitals that only the first one could place.
WITH first_run AS (
    WITH bronze_hospital_general AS (FROM bronze_hospital_general WHERE _ingest_ts < '2024-01-01'),
        bronze_readmissions AS (FROM bronze_readmissions WHERE _ingest_ts < '2024-01-01'),
        bronze_hcahps AS (FROM bronze_hcahps WHERE _ingest_ts < '2024-01-01'),
        bronze_timely_care AS (FROM bronze_timely_care WHERE _ingest_ts < '2024-01-01')
    SELECT table_name, hospital_id, state, overall_rating FROM $curated_rows
),
second_run AS (SELECT table_name, hospital_id, state, overall_rating FROM $curated_rows),
curated AS (
    SELECT 1 AS run_no, * FROM first_run
    UNION ALL SELECT 2, * FROM second_run
    UNION ALL SELECT 2, * FROM first_run ANTI JOIN second_run USING (table_name, hospital_id)
),
stored AS (
    SELECT run_no, hospital_id, hospital.state, hospital.overall_rating,
        unnest([curated.table_name] || CASE curated.table_name
            WHEN 'silver_hospital' THEN ['gold_hospital_scorecard', 'gold_peer_benchmarks']
            WHEN 'silver_readmission_measure' THEN ['gold_readmission_trends']
            ELSE []
        END) AS table_name
    FROM curated LEFT JOIN (FROM curated WHERE table_name = 'silver_hospital') AS hospital USING (run_no, hospital_id)
    UNION ALL SELECT unnest([1, 2]), NULL, NULL, NULL, 'dq_run_summary' FROM dq_run_log
)
SELECT run_no, table_name, state, count(*) AS n_rows, count(DISTINCT hospital_id) AS n_hospitals,
    count(DISTINCT hospital_id) FILTER (overall_rating IS NOT NULL) AS n_rated
FROM stored
GROUP BY ALL
