SELECT count(DISTINCT hospital_id) AS hospitals_tracked FROM $gold_scorecard_base
