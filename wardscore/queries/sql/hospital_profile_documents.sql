SELECT hospital_id, state, array_to_string(lines, chr(10)) AS profile, list_count(lines)::INTEGER AS n_facts,
    _source_batch_id
FROM (
    SELECT *, [
        'hospital_name: ' || hospital_name,
        'state: ' || state,
        'hospital_type: ' || hospital_type,
        'overall_rating: ' || overall_rating,
        'readmission_rate_overall: ' || readmission_rate_overall,
        'excess_readmission_ratio_heart_attack: ' || excess_readmission_ratio_heart_attack,
        'excess_readmission_ratio_heart_failure: ' || excess_readmission_ratio_heart_failure,
        'hcahps_communication_topbox: ' || hcahps_communication_topbox,
        'hcahps_cleanliness_topbox: ' || hcahps_cleanliness_topbox,
        'hcahps_overall_topbox: ' || hcahps_overall_topbox,
        'ed_wait_time_minutes: ' || ed_wait_time_minutes,
        'sepsis_care_pct: ' || sepsis_care_pct
    ] AS lines
    FROM $gold_scorecard
)
