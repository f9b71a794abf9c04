-- A loaded delivery's stored rows are its records. Any other delivery meets what its table held before.
WITH known AS (SELECT feed, list(column_name ORDER BY position) AS names FROM $source_columns GROUP BY feed),
sent AS (
    SELECT feed, _batch_id AS batch_id, list_transform(names, lambda name: cell[name]) AS content
    FROM $csv_rows JOIN known USING (feed)
),
held AS (
    SELECT 'hospital_general' AS feed, _batch_id AS batch_id, [*COLUMNS('^[^_]')] AS content
    FROM bronze_hospital_general
    UNION ALL SELECT 'readmissions', _batch_id, [*COLUMNS('^[^_]')] FROM bronze_readmissions
    UNION ALL SELECT 'hcahps', _batch_id, [*COLUMNS('^[^_]')] FROM bronze_hcahps
    UNION ALL SELECT 'timely_care', _batch_id, [*COLUMNS('^[^_]')] FROM bronze_timely_care
),
tallies AS (
    SELECT feed, batch_id, status, count(*) FILTER (is_sent) AS n_sent,
        if(status = 'loaded', n_sent, count(*) FILTER (NOT is_sent)) AS n_stored
    FROM $delivery_status
    LEFT JOIN (SELECT *, true AS is_sent FROM sent UNION ALL SELECT *, false FROM held) USING (feed, batch_id)
    GROUP BY feed, batch_id, status, content
)
SELECT feed, batch_id, status, n_failed_files,
    sum(n_sent)::BIGINT AS csv_records,
    sum(n_stored)::BIGINT AS stored_rows,
    sum(greatest(n_sent - n_stored, 0))::BIGINT AS missing_rows,
    sum(greatest(n_stored - n_sent, 0))::BIGINT AS extra_rows,
    status <> 'failed' AND bool_and(n_sent = n_stored) AS is_verified
FROM tallies
JOIN (SELECT feed, batch_id, count(*) - count(csv_text) AS n_failed_files FROM feed_files GROUP BY ALL)
    USING (feed, batch_id)
GROUP BY feed, batch_id, status, n_failed_files
