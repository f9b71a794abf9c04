SELECT hospital_id, state, hospital_type, metric, value,
    if(value IS NULL, NULL, 100 * worse / greatest(n_ranked - 1, 1)) AS peer_percentile, n_ranked
FROM (
    SELECT *, rank() OVER (peers ORDER BY merit NULLS LAST) - 1 AS worse, count(value) OVER peers AS n_ranked
    FROM $scorecard_metrics
    WINDOW peers AS (PARTITION BY state, hospital_type, metric)
)
