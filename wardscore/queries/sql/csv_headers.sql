-- The non-empty header fields of every download, with their column names.
SELECT file_id, feed, batch_id, position, value AS raw_header,
    regexp_replace(
        regexp_replace(lower(regexp_replace(value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '[ /-]', '_', 'g'),
        '[(),]', '', 'g'
    ) AS column_name
FROM $csv_cells
WHERE record = 1 AND value IS NOT NULL
