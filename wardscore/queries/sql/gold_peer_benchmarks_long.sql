SELECT hospital_id, state,
    unnest(['overall_rating', 'readmission_rate_overall', 'hcahps_overall_topbox']) AS metric,
    unnest([overall_rating::DOUBLE, readmission_rate_overall::DOUBLE, hcahps_overall_topbox::DOUBLE]) AS value,
    unnest([overall_rating_pctile, readmission_rate_pctile, patient_experience_pctile]) AS peer_percentile,
    peer_group_size
FROM $gold_peer_benchmarks_full
