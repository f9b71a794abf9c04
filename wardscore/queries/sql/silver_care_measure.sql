SELECT m.* EXCLUDE (_ingest_ts, _batch_id, _source_file, precedence), h.state, m._ingest_ts, m._batch_id,
    TIMESTAMP '2024-09-01' AS _silver_ts
FROM $typed_care m LEFT JOIN $silver_hospital h USING (hospital_id)
WHERE hospital_id IS NOT NULL AND measure_id IS NOT NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY hospital_id, measure_id)
