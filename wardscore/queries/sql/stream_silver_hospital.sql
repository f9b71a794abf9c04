SELECT * EXCLUDE (_silver_ts) FROM $silver_hospital
