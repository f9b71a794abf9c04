-- What becomes of each delivery: the first rule that applies decides.
WITH known AS $source_columns,
bad_headers AS (
    SELECT file_id
    FROM $csv_headers LEFT JOIN known USING (feed, column_name)
    GROUP BY file_id
    HAVING count(DISTINCT known.column_name) < count(*)
),
held AS (SELECT source AS feed, _batch_id AS batch_id, n_rows FROM $bronze_batch_counts)
SELECT feed, batch_id, coalesce(n_rows, 0) AS rows_before,
    CASE
        WHEN feed NOT IN (SELECT feed FROM known) OR count(csv_text) < count(*) THEN 'failed'
        WHEN n_rows > 0 THEN 'skipped'
        WHEN bool_or(file_id IN (FROM bad_headers)) THEN 'failed'
        ELSE 'loaded'
    END AS status
FROM feed_files LEFT JOIN held USING (feed, batch_id)
GROUP BY feed, batch_id, n_rows
