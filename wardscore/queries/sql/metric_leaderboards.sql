SELECT metric, side, position, hospital_id, state, hospital_type, value, peer_percentile, n_ranked
FROM (
    SELECT p.*,
        (row_number() OVER (by_metric ORDER BY peer_percentile DESC, merit DESC, hospital_id))::INTEGER AS top,
        (row_number() OVER (by_metric ORDER BY peer_percentile, merit, hospital_id))::INTEGER AS bottom
    FROM $directional_percentiles p JOIN $scorecard_metrics USING (hospital_id, metric)
    WHERE p.value IS NOT NULL AND n_ranked >= 10
    WINDOW by_metric AS (PARTITION BY metric)
) UNPIVOT (position FOR side IN (top, bottom))
WHERE position <= 10
