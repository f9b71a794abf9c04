SELECT hospital_id, hospital_name, state, hospital_type, overall_rating, year, _gold_ts, _source_batch_id
FROM $gold_scorecard_base
