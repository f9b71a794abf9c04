-- The facility and audit columns of all four raw tables.
SELECT *, repeat('0', 6 - length(trim(facility_id, ' '))) || nullif(trim(facility_id, ' '), '') AS hospital_id
FROM (
    SELECT 'bronze_hospital_general' AS table_name, facility_id, COLUMNS('^_') FROM bronze_hospital_general
    UNION ALL SELECT 'bronze_readmissions', facility_id, COLUMNS('^_') FROM bronze_readmissions
    UNION ALL SELECT 'bronze_hcahps', facility_id, COLUMNS('^_') FROM bronze_hcahps
    UNION ALL SELECT 'bronze_timely_care', facility_id, COLUMNS('^_') FROM bronze_timely_care
)
