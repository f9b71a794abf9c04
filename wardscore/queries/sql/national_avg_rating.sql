SELECT sign(total) * ((200 * abs(total) + n) // (2 * n)) / 100 AS avg_overall_rating
FROM (SELECT sum(overall_rating) AS total, count(overall_rating) AS n FROM $gold_scorecard_base)
