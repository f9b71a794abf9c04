SELECT hospital_id, state, hospital_type, bed_count_band, metric, value,
    100 * percent_rank() OVER (peers ORDER BY merit NULLS LAST) AS peer_percentile,
    count(*) OVER peers AS peer_group_size
FROM (SELECT hospital_id, bed_count_band FROM $size_band_peers) JOIN $scorecard_metrics USING (hospital_id)
WINDOW peers AS (PARTITION BY state, hospital_type, bed_count_band, metric)
