SELECT * EXCLUDE (_source_file, precedence),
    CASE WHEN _ingest_ts < '2024-01-01' THEN 'kept'
        WHEN min(_ingest_ts) OVER same_key < '2024-01-01' THEN 'updated'
        ELSE 'inserted' END AS action
FROM $typed_readmissions
WHERE hospital_id IS NOT NULL AND measure_id IS NOT NULL AND start_date IS NOT NULL
WINDOW same_key AS (PARTITION BY hospital_id, measure_id, start_date)
QUALIFY precedence = min(precedence) OVER same_key
