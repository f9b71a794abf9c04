WITH loaded AS $loaded_rows,
    bronze_hospital_general AS (
        FROM bronze_hospital_general UNION ALL BY NAME FROM loaded WHERE feed = 'hospital_general'
    ),
    bronze_readmissions AS (FROM bronze_readmissions UNION ALL BY NAME FROM loaded WHERE feed = 'readmissions'),
    bronze_hcahps AS (FROM bronze_hcahps UNION ALL BY NAME FROM loaded WHERE feed = 'hcahps'),
    bronze_timely_care AS (FROM bronze_timely_care UNION ALL BY NAME FROM loaded WHERE feed = 'timely_care'),
    stored AS (
        SELECT table_name, hospital_id FROM $raw_facility_rows
        UNION ALL SELECT table_name, hospital_id FROM $curated_rows
        UNION ALL SELECT 'dq_suite', NULL FROM $dq_suite
        UNION ALL SELECT 'gold_scorecard', hospital_id FROM $gold_scorecard
        UNION ALL SELECT 'gold_peer_benchmarks_full', hospital_id FROM $gold_peer_benchmarks_full
        UNION ALL SELECT 'gold_readmission_trends', hospital_id FROM $gold_readmission_trends
    ),
    tables AS (
        SELECT DISTINCT 'bronze_' || feed AS table_name FROM $source_columns
        UNION ALL SELECT table_name FROM $curated_keys
        UNION ALL SELECT unnest(['dq_suite', 'gold_scorecard', 'gold_peer_benchmarks_full', 'gold_readmission_trends'])
    )
SELECT table_name, count(stored.table_name) AS n_rows, count(DISTINCT hospital_id) AS n_hospitals
FROM tables LEFT JOIN stored USING (table_name)
GROUP BY table_name
