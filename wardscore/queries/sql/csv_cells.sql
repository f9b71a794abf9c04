-- Every field of every download. Record 1 is the header; records and positions count from 1.
WITH records AS (
    SELECT * EXCLUDE (texts), unnest(texts) AS text, generate_subscripts(texts, 1) AS record
    FROM (
        SELECT * EXCLUDE (csv_text),
            regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS texts
        FROM feed_files
    )
),
cells AS (
    SELECT * EXCLUDE (texts), unnest(texts) AS cell, generate_subscripts(texts, 1)::INTEGER AS position
    FROM (SELECT * EXCLUDE (text), regexp_extract_all(',' || text, ',((?:"[^"]*")+|[^,]*)', 1) AS texts FROM records)
)
SELECT * EXCLUDE (cell), nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '') AS value
FROM cells
