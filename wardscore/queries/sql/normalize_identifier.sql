SELECT facility_id AS raw_id, hospital_id,
    try_cast(regexp_extract(facility_id, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)::VARCHAR AS numeric_id,
    count(*) AS n_rows, count(DISTINCT table_name) AS n_feeds
FROM $raw_facility_rows
WHERE facility_id IS NOT NULL
GROUP BY ALL
