-- Each hospital's number of peers with an earlier rating, and its percentile rounded in whole numbers.
SELECT hospital_id, hospital_name, state, hospital_type, overall_rating,
    rank() OVER (peers ORDER BY overall_rating NULLS LAST) - 1 AS earlier,
    count(*) OVER peers AS peer_group_size,
    greatest(peer_group_size - 1, 1) AS others,
    ((2000 * earlier + others) // (2 * others)) / 10 AS peer_pctile
FROM $silver_hospital
WINDOW peers AS (PARTITION BY state, hospital_type)
