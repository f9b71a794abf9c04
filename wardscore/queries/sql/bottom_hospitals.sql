SELECT hospital_id, hospital_name, state, hospital_type, overall_rating, peer_pctile, peer_group_size
FROM $rating_ranks
WHERE peer_group_size >= 10
ORDER BY earlier / others, hospital_id
LIMIT 10
