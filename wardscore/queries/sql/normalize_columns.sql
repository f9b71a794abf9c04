WITH headers AS $csv_headers, known AS $source_columns
SELECT feed, batch_id, raw_header, column_name, if(known.feed IS NULL, 'new', 'known') AS status,
    count(DISTINCT file_id) AS n_files
FROM headers LEFT JOIN known USING (feed, column_name)
GROUP BY ALL
UNION ALL
SELECT feed, batch_id, NULL, column_name, 'missing', count(*)
FROM (SELECT DISTINCT file_id, feed, batch_id FROM $csv_cells)
JOIN known USING (feed)
ANTI JOIN headers USING (file_id, column_name)
GROUP BY ALL
