WITH bronze_hospital_general AS (FROM bronze_hospital_general WHERE _ingest_ts <= '2023-11-07 03:00:00')
SELECT * EXCLUDE (_silver_ts) FROM $silver_hospital
