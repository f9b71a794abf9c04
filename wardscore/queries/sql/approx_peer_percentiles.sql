SELECT hospital_id, state, hospital_type, readmission_rate_overall,
    count(*) OVER peers AS n_ranked,
    100 * percent_rank() OVER (peers ORDER BY readmission_rate_overall DESC) AS approx_pctile
FROM $gold_scorecard
WHERE readmission_rate_overall IS NOT NULL
WINDOW peers AS (PARTITION BY state, hospital_type)
