SELECT count(*) AS total_rows, count(DISTINCT hospital_id) AS unique_hospitals, count(DISTINCT state) AS n_states
FROM $silver_hospital
