SELECT table_name, row_number() OVER in_order - 1 AS version, * EXCLUDE (table_name),
    (sum(rows_added) OVER in_order)::BIGINT AS rows_total
FROM (
    SELECT table_name, _batch_id, min(_ingest_ts) AS first_ts, max(_ingest_ts) AS last_ts,
        count(DISTINCT _source_file) AS n_files, count(*) AS rows_added
    FROM $raw_facility_rows
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY table_name ORDER BY first_ts, _batch_id)
