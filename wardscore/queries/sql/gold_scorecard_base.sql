SELECT hospital_id, hospital_name, state, hospital_type, overall_rating, year(_ingest_ts)::INTEGER AS year,
    NULL::DECIMAL(6, 4) AS readmission_rate_overall,
    NULL::DECIMAL(6, 4) AS excess_readmission_ratio_heart_attack,
    NULL::DECIMAL(5, 2) AS hcahps_communication_topbox,
    NULL::DECIMAL(5, 2) AS hcahps_cleanliness_topbox,
    NULL::DECIMAL(5, 2) AS hcahps_overall_topbox,
    NULL::INTEGER AS ed_wait_time_minutes,
    NULL::DECIMAL(5, 2) AS sepsis_care_pct,
    TIMESTAMP '2024-09-01' AS _gold_ts,
    _batch_id AS _source_batch_id
FROM $silver_hospital
