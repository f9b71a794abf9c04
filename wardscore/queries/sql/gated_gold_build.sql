WITH known AS (
    SELECT facility_id FROM $raw_facility_rows WHERE hospital_id IN (SELECT hospital_id FROM $silver_hospital)
),
without_orphans AS (
    WITH bronze_readmissions AS (FROM bronze_readmissions SEMI JOIN known USING (facility_id)),
        bronze_hcahps AS (FROM bronze_hcahps SEMI JOIN known USING (facility_id)),
        bronze_timely_care AS (FROM bronze_timely_care SEMI JOIN known USING (facility_id))
    FROM $check_results
),
attempts AS (SELECT 1 AS attempt, * FROM $check_results UNION ALL SELECT 2, * FROM without_orphans)
SELECT attempt,
    if(attempt = 1, 0, (SELECT count(*) FROM $curated_rows WHERE state IS NULL)) AS quarantined_rows,
    count(*) FILTER (severity = 'HARD' AND result = 'fail') AS hard_failures,
    count(*) FILTER (severity = 'SOFT' AND result = 'fail') AS soft_failures,
    count(*) FILTER (result = 'warn') AS warnings,
    hard_failures = 0 AS published,
    if(published, (SELECT count(*) FROM $silver_hospital), 0) AS gold_rows
FROM attempts
GROUP BY attempt
