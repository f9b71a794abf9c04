WITH cells AS $csv_cells,
fields AS (
    SELECT file_id, position, trim(value, ' ') AS text, nullif(regexp_extract(text, '^[+-]?[0-9]+$'), '') AS whole
    FROM cells
    WHERE record > 1
),
tallies AS (
    SELECT file_id, position, value AS raw_header,
        count(text) AS n_values,
        count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?')) AS n_numeric,
        count(try_cast(whole AS INTEGER)) AS n_int,
        count(try_cast(whole AS BIGINT)) AS n_bigint,
        count(*) FILTER (whole LIKE '0_%') AS n_zero_led
    FROM cells LEFT JOIN fields USING (file_id, position)
    WHERE record = 1
    GROUP BY ALL
)
SELECT file_id, position, raw_header,
    CASE n_values WHEN 0 THEN 'string' WHEN n_int THEN 'int' WHEN n_bigint THEN 'bigint'
        WHEN n_numeric THEN 'double' ELSE 'string' END AS inferred_type,
    n_values, n_numeric, n_zero_led
FROM tallies
