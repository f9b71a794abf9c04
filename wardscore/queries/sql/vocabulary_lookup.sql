SELECT feed, nullif(trim(raw_id, ' '), '') AS measure_id,
    coalesce(canonical_name, trim(name, ' ')) AS standard_name, spelling IS NOT NULL AS is_mapped,
    count(*) AS n_rows, count(DISTINCT name) AS n_spellings
FROM (
    SELECT 'readmissions' AS feed, measure_id AS raw_id, measure_name AS name FROM bronze_readmissions
    UNION ALL SELECT 'hcahps', hcahps_measure_id, hcahps_question FROM bronze_hcahps
    UNION ALL SELECT 'timely_care', measure_id, measure_name FROM bronze_timely_care
)
LEFT JOIN measure_vocabulary ON spelling = lower(trim(name, ' '))
GROUP BY ALL
