SELECT _batch_id,
    CASE
        WHEN hospital_id IS NULL OR measure_id IS NULL OR start_date IS NULL THEN 'bad_key'
        WHEN hospital_id NOT IN (SELECT hospital_id FROM $silver_hospital) THEN 'orphan'
        WHEN predicted_readmission_rate IS NULL THEN 'no_rate'
        ELSE 'ok'
    END AS outcome,
    count(*) AS n_rows,
    count(DISTINCT hospital_id) AS n_hospitals
FROM $typed_readmissions
GROUP BY 1, 2
