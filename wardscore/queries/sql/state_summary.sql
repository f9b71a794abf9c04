SELECT state, n_hospitals,
    sign(stars) * ((200 * abs(stars) + n_hospitals) // (2 * n_hospitals)) / 100 AS avg_rating,
    (sign(units) * ((2 * abs(units) + n_rates) // (2 * n_rates)) * 0.01)::DECIMAL(6, 2) AS avg_readmission_pct
FROM (
    SELECT state, count(*) AS n_hospitals, sum(overall_rating) AS stars,
        sum(readmission_rate_overall * 10000)::BIGINT AS units, count(readmission_rate_overall) AS n_rates
    FROM $gold_scorecard
    WHERE overall_rating IS NOT NULL
    GROUP BY state
)
ORDER BY n_hospitals DESC, state
