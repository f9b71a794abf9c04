-- Typed directory rows, numbered so that of any two the one with the lower precedence wins.
SELECT *, row_number() OVER (
    ORDER BY _ingest_ts DESC, _batch_id DESC, hospital_name DESC, state DESC, city DESC, address DESC,
        zip_code DESC, hospital_type DESC, hospital_ownership DESC, county DESC, phone DESC,
        has_emergency_services DESC, is_overall_rating_suppressed DESC, overall_rating DESC
) AS precedence
FROM $typed_directory
