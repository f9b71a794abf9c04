-- The source columns of each feed's raw table, numbered from 1.
WITH tables AS (
    SELECT 'hospital_general' AS feed, list(column_name) AS names FROM (DESCRIBE bronze_hospital_general)
    UNION ALL SELECT 'readmissions', list(column_name) FROM (DESCRIBE bronze_readmissions)
    UNION ALL SELECT 'hcahps', list(column_name) FROM (DESCRIBE bronze_hcahps)
    UNION ALL SELECT 'timely_care', list(column_name) FROM (DESCRIBE bronze_timely_care)
)
FROM (SELECT feed, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name FROM tables)
WHERE column_name NOT IN ('_ingest_ts', '_source_file', '_batch_id')
