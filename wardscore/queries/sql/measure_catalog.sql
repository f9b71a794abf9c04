WITH named AS (
    SELECT table_name, measure_id, hospital_id, _ingest_ts,
        coalesce(canonical_name, name) AS standard_name, spelling IS NOT NULL AS is_mapped
    FROM (SELECT *, coalesce(measure_name, hcahps_question) AS name FROM $curated_rows)
    LEFT JOIN measure_vocabulary ON spelling = lower(name)
    WHERE measure_id IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, measure_id, standard_name, is_mapped) AS n_rows FROM named
)
SELECT table_name, measure_id,
    first(standard_name ORDER BY is_mapped DESC, n_rows DESC, standard_name) AS standard_name,
    bool_or(is_mapped) AS is_mapped,
    count(DISTINCT hospital_id) AS n_hospitals,
    max(_ingest_ts) AS newest_ts
FROM counted
GROUP BY table_name, measure_id
