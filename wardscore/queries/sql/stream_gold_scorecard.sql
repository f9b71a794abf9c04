SELECT * EXCLUDE (_gold_ts) FROM $gold_scorecard
