-- Orphans lose their key for the second attempt, which takes them out of curation but not out of the volumes.
WITH loaded AS $loaded_rows,
    bronze_hospital_general AS (
        FROM bronze_hospital_general UNION ALL BY NAME FROM loaded WHERE feed = 'hospital_general'
    ),
    bronze_readmissions AS (FROM bronze_readmissions UNION ALL BY NAME FROM loaded WHERE feed = 'readmissions'),
    bronze_hcahps AS (FROM bronze_hcahps UNION ALL BY NAME FROM loaded WHERE feed = 'hcahps'),
    bronze_timely_care AS (FROM bronze_timely_care UNION ALL BY NAME FROM loaded WHERE feed = 'timely_care'),
    known AS (
        SELECT DISTINCT facility_id AS known_id FROM $raw_facility_rows
        WHERE hospital_id IN (SELECT hospital_id FROM $silver_hospital)
    ),
    without_orphans AS (
        WITH bronze_readmissions AS (
            SELECT * REPLACE (known_id AS facility_id)
            FROM bronze_readmissions LEFT JOIN known ON known_id = facility_id
        ),
        bronze_hcahps AS (
            SELECT * REPLACE (known_id AS facility_id)
            FROM bronze_hcahps LEFT JOIN known ON known_id = facility_id
        ),
        bronze_timely_care AS (
            SELECT * REPLACE (known_id AS facility_id)
            FROM bronze_timely_care LEFT JOIN known ON known_id = facility_id
        )
        FROM $quality_run
    )
SELECT 1 AS attempt, * FROM $quality_run UNION ALL SELECT 2, * FROM without_orphans
