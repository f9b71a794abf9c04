-- Every raw directory row, cleaned and typed.
SELECT
    repeat('0', 6 - length(trim(facility_id, ' '))) || nullif(trim(facility_id, ' '), '') AS hospital_id,
    trim(facility_name, ' ') AS hospital_name,
    upper(trim(state, ' ')) AS state,
    trim(city_town, ' ') AS city,
    trim(address, ' ') AS address,
    repeat('0', 5 - length(trim(zip_code, ' '))) || nullif(trim(zip_code, ' '), '') AS zip_code,
    trim(hospital_type, ' ') AS hospital_type,
    trim(hospital_ownership, ' ') AS hospital_ownership,
    trim(county_parish, ' ') AS county,
    trim(telephone_number, ' ') AS phone,
    upper(trim(emergency_services, ' ')) = 'YES' AS has_emergency_services,
    hospital_overall_rating IN ('Not Available', 'N/A', '*') AS is_overall_rating_suppressed,
    try_cast(regexp_extract(hospital_overall_rating, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS overall_rating,
    _ingest_ts,
    _batch_id
FROM bronze_hospital_general
