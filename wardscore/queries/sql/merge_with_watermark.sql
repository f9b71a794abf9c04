SELECT * EXCLUDE (state, _silver_ts),
    CASE WHEN _ingest_ts < '2024-01-01' THEN 1 WHEN _ingest_ts < '2024-05-01' THEN 2 ELSE 3 END AS run_no
FROM $silver_patient_experience
