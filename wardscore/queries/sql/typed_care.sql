-- Every raw care row, cleaned and typed. Of any two, the one with the lower precedence wins.
SELECT *, row_number() OVER (
    ORDER BY _ingest_ts DESC, _batch_id DESC, measure_name DESC, score DESC, sample DESC, footnote DESC
) AS precedence
FROM (
    SELECT
        repeat('0', 6 - length(trim(facility_id, ' '))) || nullif(trim(facility_id, ' '), '') AS hospital_id,
        nullif(trim(measure_id, ' '), '') AS measure_id,
        trim(measure_name, ' ') AS measure_name,
        trim(score, ' ') AS score,
        try_cast(regexp_extract(sample, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS sample,
        trim(footnote, ' ') AS footnote,
        _ingest_ts,
        _batch_id,
        _source_file
    FROM bronze_timely_care
)
