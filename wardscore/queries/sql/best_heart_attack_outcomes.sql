SELECT state,
    (row_number() OVER (by_state ORDER BY excess_readmission_ratio_heart_attack, hospital_id))::INTEGER AS position,
    hospital_id, hospital_name, excess_readmission_ratio_heart_attack, overall_rating,
    count(*) OVER by_state AS n_candidates
FROM $gold_scorecard
WHERE excess_readmission_ratio_heart_attack > 0
WINDOW by_state AS (PARTITION BY state)
QUALIFY position <= 10
