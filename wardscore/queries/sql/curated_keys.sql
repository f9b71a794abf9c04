-- The curated tables and their key columns.
FROM (VALUES
    ('silver_hospital', 'hospital_id'),
    ('silver_readmission_measure', 'hospital_id,measure_id,start_date'),
    ('silver_patient_experience', 'hospital_id,hcahps_measure_id'),
    ('silver_care_measure', 'hospital_id,measure_id')
) AS tables (table_name, key_columns)
