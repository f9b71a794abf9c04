WITH keyed AS (
    SELECT 'bronze_hospital_general' AS table_name, 'facility_id' AS label, _batch_id, [facility_id] AS key
    FROM bronze_hospital_general
    UNION ALL
    SELECT 'bronze_readmissions', 'facility_id,measure_id,start_date', _batch_id,
        [facility_id, measure_id, start_date]
    FROM bronze_readmissions
    UNION ALL
    SELECT 'bronze_hcahps', 'facility_id,hcahps_measure_id', _batch_id, [facility_id, hcahps_measure_id]
    FROM bronze_hcahps
    UNION ALL
    SELECT 'bronze_timely_care', 'facility_id,measure_id', _batch_id, [facility_id, measure_id]
    FROM bronze_timely_care
),
batches AS (
    SELECT table_name, label, _batch_id,
        sum(n) FILTER (list_count(key) < len(key)) AS incomplete, count(*) FILTER (n > 1) AS repeated
    FROM (SELECT *, count(*) AS n FROM keyed GROUP BY ALL)
    GROUP BY ALL
)
SELECT table_name, _batch_id,
    CASE WHEN incomplete > 0 THEN 'pk_not_null(' WHEN repeated > 0 THEN 'pk_unique(' ELSE 'pk(' END
        || label || ')' AS check_name,
    'HARD' AS severity,
    if(coalesce(incomplete, repeated) > 0, 'fail', 'pass') AS result,
    coalesce(incomplete, repeated)::BIGINT AS rows_failed
FROM batches
