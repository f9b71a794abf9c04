WITH keyed AS (
    SELECT 'bronze_hospital_general' AS table_name, _batch_id, precedence, [hospital_id] AS key,
        coalesce(state, '') <> '' AS is_usable
    FROM $ordered_directory
    UNION ALL
    SELECT 'bronze_readmissions', _batch_id, precedence, [hospital_id, measure_id, start_date::VARCHAR], true
    FROM $typed_readmissions
    UNION ALL
    SELECT 'bronze_hcahps', _batch_id, precedence, [hospital_id, hcahps_measure_id], true FROM $typed_experience
    UNION ALL
    SELECT 'bronze_timely_care', _batch_id, precedence, [hospital_id, measure_id], true FROM $typed_care
),
fates AS (
    SELECT table_name, _batch_id, CASE
        WHEN list_count(key) < len(key) THEN 'bad_key'
        WHEN precedence > min(precedence) OVER (PARTITION BY table_name, key) THEN 'superseded'
        WHEN NOT is_usable THEN 'no_state'
        ELSE 'curated' END AS fate
    FROM keyed
)
SELECT table_name, _batch_id,
    count(*) AS bronze_rows,
    count(*) FILTER (fate = 'bad_key') AS bad_key_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'no_state') AS no_state_rows,
    count(*) FILTER (fate = 'curated') AS silver_rows
FROM fates
GROUP BY ALL
