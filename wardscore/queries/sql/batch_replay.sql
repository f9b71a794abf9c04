WITH sound AS (
    WITH bronze_readmissions AS (FROM bronze_readmissions LIMIT 0)
    SELECT batch_id FROM $delivery_status WHERE feed = 'readmissions' AND status = 'loaded'
),
afterwards AS (
    SELECT _batch_id, _source_file, _ingest_ts FROM bronze_readmissions WHERE _batch_id NOT IN (FROM sound)
    UNION ALL
    SELECT _batch_id, _source_file, _ingest_ts FROM $csv_rows
    WHERE feed = 'readmissions' AND _batch_id IN (FROM sound)
)
SELECT _batch_id, _batch_id IN (FROM sound) AS replayed, rows_before, count(_source_file) AS rows_after,
    count(DISTINCT _source_file) AS n_source_files, max(_ingest_ts) AS latest_ts
FROM (SELECT _batch_id, count(*) AS rows_before FROM bronze_readmissions GROUP BY _batch_id)
LEFT JOIN afterwards USING (_batch_id)
GROUP BY _batch_id, rows_before
