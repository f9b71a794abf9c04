SELECT (DATE '2024-09-01' - max(built)::DATE)::INTEGER AS days_since_last_gold_build,
    days_since_last_gold_build > 30 AS is_overdue
FROM (SELECT (SELECT max(_ingest_ts) FROM bronze_hospital_general) AS built FROM $gold_scorecard_base)
