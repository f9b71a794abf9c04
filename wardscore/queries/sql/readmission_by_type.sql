SELECT hospital_type,
    (sign(units) * ((2 * abs(units) + n) // (2 * n)) * 0.01)::DECIMAL(6, 2) AS avg_readmission_pct, n
FROM (
    SELECT hospital_type, sum(readmission_rate_overall * 10000)::BIGINT AS units, count(*) AS n
    FROM $gold_scorecard
    WHERE readmission_rate_overall IS NOT NULL
    GROUP BY hospital_type
)
ORDER BY avg_readmission_pct DESC, hospital_type NULLS FIRST
