SELECT hospital_ownership, n,
    (sign(units) * ((2 * abs(units) + n) // (2 * n)) * 0.01)::DECIMAL(6, 2) AS avg_readmission_pct,
    ((sign(gap) * ((2 * abs(gap) + divisor) // (2 * divisor)))::BIGINT * 0.01)::DECIMAL(6, 2) AS gap_to_national_pct
FROM (
    SELECT hospital_ownership, count(*) AS n, sum(readmission_rate_overall * 10000)::BIGINT AS units,
        units * sum(n) OVER () - n * sum(units) OVER () AS gap,
        n * sum(n) OVER () AS divisor
    FROM $gold_scorecard JOIN $silver_hospital USING (hospital_id)
    WHERE readmission_rate_overall IS NOT NULL
    GROUP BY hospital_ownership
)
