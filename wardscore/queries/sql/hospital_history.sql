WITH loads AS (
    SELECT *, (hospital_name, state, hospital_type, hospital_ownership, overall_rating) AS content
    FROM $ordered_directory
    WHERE hospital_id IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY hospital_id, _ingest_ts) AND state <> ''
),
openings AS (
    FROM loads QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY hospital_id ORDER BY _ingest_ts)
)
SELECT hospital_id, (row_number() OVER timeline)::INTEGER AS version,
    hospital_name, state, hospital_type, hospital_ownership, overall_rating,
    _ingest_ts AS valid_from, lead(_ingest_ts) OVER timeline AS valid_to, _batch_id
FROM openings
WINDOW timeline AS (PARTITION BY hospital_id ORDER BY _ingest_ts)
