SELECT hospital_id,
    if(hospital_id IN (SELECT hospital_id FROM $typed_directory), 'no_state', 'never_listed') AS reason,
    count(*) FILTER (table_name = 'silver_readmission_measure') AS readmission_rows,
    count(*) FILTER (table_name = 'silver_patient_experience') AS experience_rows,
    count(*) FILTER (table_name = 'silver_care_measure') AS care_rows
FROM $curated_rows
WHERE state IS NULL
GROUP BY hospital_id
