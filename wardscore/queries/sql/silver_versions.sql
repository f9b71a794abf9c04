WITH versions (version, operation, cutoff) AS (
    VALUES (0::BIGINT, 'create', TIMESTAMP '2024-01-01'), (1, 'merge', '2024-05-01'), (2, 'merge', 'infinity')
),
sources AS (
    SELECT version AS merged_in, hospital.*
    FROM versions, LATERAL (
        WITH bronze_hospital_general AS (FROM bronze_hospital_general WHERE _ingest_ts < cutoff)
        FROM $silver_hospital
    ) AS hospital
),
stored AS (
    FROM versions LEFT JOIN sources ON merged_in <= version
    QUALIFY row_number() OVER (PARTITION BY version, hospital_id ORDER BY merged_in DESC) = 1
)
SELECT version, operation, count(hospital_id) AS n_hospitals, count(overall_rating) AS n_rated,
    max(_ingest_ts) AS newest_ts
FROM stored
GROUP BY ALL
