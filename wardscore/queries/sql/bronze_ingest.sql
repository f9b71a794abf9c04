WITH deliveries AS (
    SELECT *, if(status = 'loaded', coalesce(n_records, 0), 0) AS appended
    FROM $delivery_status
    LEFT JOIN (SELECT feed, _batch_id AS batch_id, count(*) AS n_records FROM $csv_rows GROUP BY ALL)
        USING (feed, batch_id)
)
SELECT feed, batch_id, status,
    if(status = 'failed', -1, appended) AS rows_written,
    rows_before + appended AS batch_rows,
    (coalesce(history, 0) + sum(appended) OVER (PARTITION BY feed))::BIGINT AS table_rows
FROM deliveries
LEFT JOIN (SELECT source AS feed, sum(n_rows) AS history FROM $bronze_batch_counts GROUP BY ALL) USING (feed)
