-- Each hospital's nine national shares, for those that report at least three metrics.
SELECT hospital_id, count(value)::INTEGER AS n_metrics, list(share ORDER BY metric) AS vector
FROM (
    SELECT *,
        rank() OVER (PARTITION BY metric ORDER BY value) - 1 AS n_lower,
        count(*) OVER (PARTITION BY metric, value) AS n_equal,
        if(value IS NULL, 0.5, (n_lower + n_equal / 2) / count(value) OVER (PARTITION BY metric)) AS share
    FROM $scorecard_metrics
)
GROUP BY hospital_id
HAVING n_metrics >= 3
