SELECT 'hospitals_tracked' AS tile, 1 AS position, count(*) AS n_rows FROM $hospitals_tracked
UNION ALL SELECT 'national_avg_rating', 2, count(*) FROM $national_avg_rating
UNION ALL SELECT 'state_summary', 3, count(*) FROM $state_summary
UNION ALL SELECT 'top_hospitals', 4, count(*) FROM $top_hospitals
UNION ALL SELECT 'bottom_hospitals', 5, count(*) FROM $bottom_hospitals
UNION ALL SELECT 'percentile_histogram', 6, count(*) FROM $percentile_histogram
UNION ALL SELECT 'readmission_by_type', 7, count(*) FROM $readmission_by_type
UNION ALL SELECT 'hospital_lookup', 8, count(*) FROM $hospital_lookup
UNION ALL SELECT 'latest_dq_run', 9, count(*) FROM $latest_dq_run
UNION ALL SELECT 'gold_freshness', 10, count(*) FROM $gold_freshness
