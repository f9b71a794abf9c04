SELECT hospital_id, hospital_name, state, hospital_type, overall_rating, year,
    100 * percent_rank() OVER (peers ORDER BY overall_rating NULLS LAST) AS overall_rating_pctile,
    count(*) OVER peers AS peer_group_size
FROM $gold_scorecard_base
WINDOW peers AS (PARTITION BY state, hospital_type)
