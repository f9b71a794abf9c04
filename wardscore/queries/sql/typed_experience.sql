-- Every raw patient-experience row, cleaned and typed. Of any two, the one with the lower precedence wins.
SELECT *, row_number() OVER (
    ORDER BY _ingest_ts DESC, _batch_id DESC, hcahps_question DESC, top_box_percent DESC,
        bottom_box_percent DESC, response_rate_percent DESC
) AS precedence
FROM (
    SELECT
        repeat('0', 6 - length(trim(facility_id, ' '))) || nullif(trim(facility_id, ' '), '') AS hospital_id,
        nullif(trim(hcahps_measure_id, ' '), '') AS hcahps_measure_id,
        trim(hcahps_question, ' ') AS hcahps_question,
        try_cast(regexp_extract(COLUMNS('_percent$'), '^ *([+-]?[0-9]+([.][0-9]+)?) *$', 1) AS DECIMAL(5, 2)),
        _ingest_ts,
        _batch_id,
        _source_file
    FROM bronze_hcahps
)
