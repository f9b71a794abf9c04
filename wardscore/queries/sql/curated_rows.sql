-- The rows of all four curated tables. A column that a table lacks is null.
SELECT 'silver_hospital' AS table_name, * FROM $silver_hospital
UNION ALL BY NAME
SELECT 'silver_readmission_measure' AS table_name, * FROM $silver_readmission_measure
UNION ALL BY NAME
SELECT 'silver_patient_experience' AS table_name, * RENAME (hcahps_measure_id AS measure_id)
FROM $silver_patient_experience
UNION ALL BY NAME
SELECT 'silver_care_measure' AS table_name, * FROM $silver_care_measure
