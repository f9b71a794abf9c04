SELECT table_name, hospital_id, measure_id, start_date, state, name AS measure_name,
    coalesce(canonical_name, name) AS standard_name, spelling IS NOT NULL AS is_mapped, _batch_id
FROM (SELECT *, coalesce(measure_name, hcahps_question) AS name FROM $curated_rows)
LEFT JOIN measure_vocabulary ON spelling = lower(name)
WHERE table_name <> 'silver_hospital'
