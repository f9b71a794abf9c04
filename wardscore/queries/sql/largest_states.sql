SELECT state, count(*) AS n_hospitals, avg(overall_rating) AS avg_rating
FROM $gold_scorecard_base
GROUP BY state
ORDER BY n_hospitals DESC, state
LIMIT 15
