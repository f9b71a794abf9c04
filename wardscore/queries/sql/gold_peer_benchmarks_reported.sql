WITH percentiles AS (
    SELECT hospital_id,
        max(peer_percentile) FILTER (metric = 'overall_rating') AS overall_rating_pctile,
        max(peer_percentile) FILTER (metric = 'readmission_rate_overall') AS readmission_rate_pctile,
        max(peer_percentile) FILTER (metric = 'hcahps_overall_topbox') AS patient_experience_pctile
    FROM $directional_percentiles
    GROUP BY hospital_id
)
SELECT *, count(*) OVER (PARTITION BY state, hospital_type) AS peer_group_size
FROM $gold_scorecard JOIN percentiles USING (hospital_id)
