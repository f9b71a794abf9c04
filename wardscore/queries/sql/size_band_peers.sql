WITH beds AS (
    SELECT repeat('0', 6 - length(trim(facility_id, ' '))) || nullif(trim(facility_id, ' '), '') AS hospital_id,
        bed_count
    FROM hospital_beds
    WHERE bed_count > 0
    QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY report_date DESC, report_id DESC) = 1
),
sized AS (
    SELECT hospital_id, state, hospital_type, bed_count,
        CASE WHEN bed_count IS NULL THEN 'unknown' WHEN bed_count < 100 THEN 'small'
            WHEN bed_count < 300 THEN 'medium' ELSE 'large' END AS bed_count_band,
        overall_rating
    FROM $silver_hospital LEFT JOIN beds USING (hospital_id)
)
SELECT *,
    100 * percent_rank() OVER (peers ORDER BY overall_rating NULLS LAST) AS overall_rating_pctile,
    count(*) OVER peers AS peer_group_size
FROM sized
WINDOW peers AS (PARTITION BY state, hospital_type, bed_count_band)
