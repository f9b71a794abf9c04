SELECT *,
    100 * percent_rank() OVER (peers ORDER BY overall_rating NULLS LAST) AS overall_rating_pctile,
    100 * percent_rank() OVER (peers ORDER BY readmission_rate_overall DESC NULLS LAST) AS readmission_rate_pctile,
    100 * percent_rank() OVER (peers ORDER BY hcahps_overall_topbox NULLS LAST) AS patient_experience_pctile,
    count(*) OVER peers AS peer_group_size
FROM $gold_scorecard
WINDOW peers AS (PARTITION BY state, hospital_type)
