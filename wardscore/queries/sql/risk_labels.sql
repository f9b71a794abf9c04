-- Each hospital's label and split for the readmission-risk model.
SELECT hospital_id,
    CASE WHEN label IS NULL THEN 'unlabelled' WHEN hospital_id[-1] IN ('0', '5') THEN 'test' ELSE 'train' END
        AS split,
    label
FROM $silver_hospital LEFT JOIN (
    SELECT hospital_id, (last(excess_readmission_ratio ORDER BY start_date) > 1)::INTEGER AS label
    FROM $silver_readmission_measure
    WHERE measure_id = 'READM_30_HOSP_WIDE' AND excess_readmission_ratio IS NOT NULL
    GROUP BY hospital_id
) USING (hospital_id)
