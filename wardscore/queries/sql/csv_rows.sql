-- Every data record of every download, as a map from column name to value.
SELECT feed, landed_ts AS _ingest_ts, file_name AS _source_file, batch_id AS _batch_id,
    map_from_entries(list((column_name, value)) FILTER (column_name IS NOT NULL)) AS cell
FROM $csv_cells
LEFT JOIN (SELECT file_id, column_name, min(position) AS position FROM $csv_headers GROUP BY ALL)
    USING (file_id, position)
WHERE record > 1
GROUP BY file_id, record, feed, landed_ts, file_name, batch_id
