WITH cells AS (
    SELECT 'bronze_hospital_general' AS table_name, column_name, value
    FROM bronze_hospital_general UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL SELECT 'bronze_readmissions', column_name, value
    FROM bronze_readmissions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL SELECT 'bronze_hcahps', column_name, value
    FROM bronze_hcahps UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL SELECT 'bronze_timely_care', column_name, value
    FROM bronze_timely_care UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
)
SELECT table_name, position, column_name,
    count(cells.column_name) AS n_rows,
    n_rows - count(value) AS n_null,
    count(*) FILTER (trim(value, ' ') = '') AS n_blank,
    count(*) FILTER (value IN ('Not Available', 'N/A', '*')) AS n_withheld,
    max(length(value))::INTEGER AS max_length
FROM (SELECT 'bronze_' || feed AS table_name, * FROM $source_columns)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, position, column_name
