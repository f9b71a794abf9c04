WITH copies AS (
    SELECT 'silver_readmission_measure' AS table_name, * FROM $typed_readmissions
    UNION ALL BY NAME
    SELECT 'silver_patient_experience' AS table_name, * RENAME (hcahps_measure_id AS measure_id)
    FROM $typed_experience
    UNION ALL BY NAME
    SELECT 'silver_care_measure' AS table_name, * FROM $typed_care
),
files AS (
    SELECT table_name, hospital_id, measure_id, start_date, _ingest_ts, _batch_id, min(_source_file) AS _source_file
    FROM copies
    GROUP BY ALL
)
SELECT hospital_id, metric, _batch_id, _source_file, count(*) AS n_values, max(_ingest_ts) AS last_ingest_ts
FROM $measure_values v JOIN files USING (table_name, hospital_id, measure_id, _ingest_ts, _batch_id)
WHERE v.start_date IS NOT DISTINCT FROM files.start_date
    AND hospital_id IN (SELECT hospital_id FROM $silver_hospital)
GROUP BY ALL
