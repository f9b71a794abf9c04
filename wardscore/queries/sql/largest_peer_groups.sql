SELECT state, hospital_type,
    ((2000 * sum(earlier) + sum(others)) // (2 * sum(others))) / 10 AS avg_pctile,
    count(*)::DOUBLE AS peer_size
FROM $rating_ranks
GROUP BY state, hospital_type
ORDER BY peer_size DESC, state, hospital_type NULLS LAST
LIMIT 20
