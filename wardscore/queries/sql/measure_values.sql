-- The curated values that enter each scorecard metric, in whole units of the metric's last decimal place.
SELECT * FROM (
    SELECT table_name, hospital_id, measure_id, start_date, _ingest_ts, _batch_id, metric,
        CASE metric
            WHEN 'readmission_rate_overall' THEN (predicted_readmission_rate * 10000)::BIGINT
            WHEN 'ed_wait_time_minutes' THEN try_cast(try_cast(number AS DECIMAL(18, 0)) AS INTEGER)
            WHEN 'sepsis_care_pct' THEN (try_cast(number AS DECIMAL(5, 2)) * 100)::BIGINT
            ELSE coalesce(excess_readmission_ratio * 10000, top_box_percent * 100)::BIGINT
        END AS units
    FROM (SELECT *, regexp_extract(score, '^[+-]?[0-9]+([.][0-9]+)?$') AS number FROM $curated_rows)
    JOIN (VALUES
        ('silver_readmission_measure', 'READM_30_HOSP_WIDE', 'readmission_rate_overall'),
        ('silver_readmission_measure', 'READM_30_AMI', 'excess_readmission_ratio_heart_attack'),
        ('silver_readmission_measure', 'READM_30_HF', 'excess_readmission_ratio_heart_failure'),
        ('silver_patient_experience', 'H_COMP_1_A_P', 'hcahps_communication_topbox'),
        ('silver_patient_experience', 'H_CLEAN_HSP_A_P', 'hcahps_cleanliness_topbox'),
        ('silver_patient_experience', 'H_OVERALL', 'hcahps_overall_topbox'),
        ('silver_care_measure', 'OP_18b', 'ed_wait_time_minutes'),
        ('silver_care_measure', 'SEP_1', 'sepsis_care_pct')
    ) AS metrics (table_name, measure_id, metric) USING (table_name, measure_id)
)
WHERE units IS NOT NULL
