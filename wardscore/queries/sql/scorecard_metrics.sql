-- One row per hospital and metric. A greater merit is always better.
SELECT hospital_id, state, hospital_type, metric, value,
    if(metric LIKE '%readmission%' OR metric = 'ed_wait_time_minutes', -value, value) AS merit
FROM (
    SELECT hospital_id, state, hospital_type, COLUMNS('rating|readmission|topbox|minutes|sepsis')::DOUBLE
    FROM $gold_scorecard
) UNPIVOT INCLUDE NULLS (value FOR metric IN (* EXCLUDE (hospital_id, state, hospital_type)))
