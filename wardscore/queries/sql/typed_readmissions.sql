-- Every raw readmission row, cleaned and typed. Of any two, the one with the lower precedence wins.
SELECT *, row_number() OVER (
    ORDER BY _ingest_ts DESC, _batch_id DESC, measure_name DESC, end_date DESC, excess_readmission_ratio DESC,
        predicted_readmission_rate DESC, expected_readmission_rate DESC, number_of_discharges DESC
) AS precedence
FROM (
    SELECT
        repeat('0', 6 - length(trim(facility_id, ' '))) || nullif(trim(facility_id, ' '), '') AS hospital_id,
        nullif(trim(measure_id, ' '), '') AS measure_id,
        trim(measure_name, ' ') AS measure_name,
        try_strptime(
            regexp_extract(COLUMNS('_date$'), '^ *([0-9]{2}/[0-9]{2}/[0-9]{4}) *$', 1), '%m/%d/%Y'
        )::DATE,
        try_cast(
            regexp_extract(COLUMNS('_readmission_'), '^ *([+-]?[0-9]+([.][0-9]+)?) *$', 1) AS DECIMAL(5, 4)
        ),
        try_cast(regexp_extract(COLUMNS('discharges'), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER),
        _ingest_ts,
        _batch_id,
        _source_file
    FROM bronze_readmissions
)
