-- Every raw value of a typed column, nulls included, and whether it survives its typing.
WITH cells AS (
    SELECT 'bronze_hospital_general' AS table_name, _batch_id, 'hospital_overall_rating' AS column_name,
        hospital_overall_rating AS raw_value
    FROM bronze_hospital_general
    UNION ALL BY NAME
    SELECT 'bronze_readmissions' AS table_name, _batch_id, measure_id, column_name, raw_value
    FROM bronze_readmissions
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('_date|_readmission_|discharges')))
    UNION ALL BY NAME
    SELECT 'bronze_hcahps' AS table_name, _batch_id, column_name, raw_value
    FROM bronze_hcahps UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('_percent')))
    UNION ALL BY NAME
    SELECT 'bronze_timely_care' AS table_name, _batch_id, 'sample' AS column_name, sample AS raw_value
    FROM bronze_timely_care
)
SELECT *,
    trim(raw_value, ' ') AS text,
    regexp_extract(text, '^[+-]?[0-9]+([.][0-9]+)?$') AS number,
    raw_value IN ('Not Available', 'N/A', '*') AS is_withheld,
    CASE
        WHEN column_name LIKE '%date'
            THEN try_strptime(regexp_extract(text, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'), '%m/%d/%Y') IS NOT NULL
        WHEN column_name LIKE '%readmission%' THEN try_cast(number AS DECIMAL(5, 4)) IS NOT NULL
        WHEN column_name LIKE '%percent' THEN try_cast(number AS DECIMAL(5, 2)) IS NOT NULL
        ELSE try_cast(regexp_extract(text, '^[+-]?[0-9]+$') AS INTEGER) IS NOT NULL
    END AS is_parsed
FROM cells
