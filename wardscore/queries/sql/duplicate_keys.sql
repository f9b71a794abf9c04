SELECT _batch_id, hospital_id, question AS hcahps_measure_id,
    count(*) AS n_rows,
    count(DISTINCT [top_box_percent, bottom_box_percent, response_rate_percent]) AS n_versions,
    n_versions > 1 AS is_conflict
FROM (
    SELECT *,
        repeat('0', 6 - length(trim(facility_id, ' '))) || nullif(trim(facility_id, ' '), '') AS hospital_id,
        nullif(trim(hcahps_measure_id, ' '), '') AS question
    FROM bronze_hcahps
)
WHERE hospital_id IS NOT NULL AND question IS NOT NULL
GROUP BY _batch_id, hospital_id, question
HAVING n_rows > 1
