WITH sources AS (
    SELECT hospital_id, _batch_id,
        (hospital_name, state, city, address, zip_code, hospital_type, hospital_ownership, county, phone,
            has_emergency_services, is_overall_rating_suppressed, overall_rating) AS content
    FROM $ordered_directory
    WHERE hospital_id IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY hospital_id, _batch_id) AND state <> ''
),
steps AS (SELECT *, lag(content) OVER (PARTITION BY hospital_id ORDER BY _batch_id) AS replaced FROM sources)
SELECT row_number() OVER (ORDER BY _batch_id) - 1 AS version,
    _batch_id,
    count(hospital_id) AS source_rows,
    count(hospital_id) - count(replaced) AS inserted,
    count(replaced) AS updated,
    count(replaced) FILTER (replaced IS DISTINCT FROM content) AS changed,
    (sum(inserted) OVER (ORDER BY _batch_id))::BIGINT AS rows_total
FROM (SELECT DISTINCT _batch_id FROM bronze_hospital_general) LEFT JOIN steps USING (_batch_id)
GROUP BY _batch_id
