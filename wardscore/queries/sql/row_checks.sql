-- The checks that count rows. A null-rate check's upper bound is its limit in percent.
SELECT *,
    kind || '(' || failing_column || if(kind = 'range', ',' || low || '..' || high, '') || ')' AS check_name
FROM (VALUES
    ('silver_hospital', 'null_rate', 'state', NULL, 0),
    ('silver_hospital', 'null_rate', 'hospital_name', NULL, 1),
    ('silver_hospital', 'null_rate', 'overall_rating', NULL, 25),
    ('silver_hospital', 'range', 'overall_rating', 1, 5),
    ('silver_readmission_measure', 'null_rate', 'predicted_readmission_rate', NULL, 15),
    ('silver_readmission_measure', 'fk', 'hospital_id', NULL, NULL),
    ('silver_patient_experience', 'range', 'top_box_percent', 0, 100),
    ('silver_patient_experience', 'range', 'bottom_box_percent', 0, 100),
    ('silver_patient_experience', 'fk', 'hospital_id', NULL, NULL),
    ('silver_care_measure', 'fk', 'hospital_id', NULL, NULL)
) AS checks (table_name, kind, failing_column, low, high)
