SELECT hospital_id, s.hospital_name, s.state, s.hospital_type, s.overall_rating,
    (100 * readmission_rate_overall)::DECIMAL(6, 2) AS readmission_pct,
    hcahps_overall_topbox AS patient_exp_topbox_pct,
    peer_pctile
FROM $gold_scorecard s JOIN $rating_ranks USING (hospital_id)
WHERE s.state = 'VA'
ORDER BY s.overall_rating DESC NULLS LAST, hospital_id
