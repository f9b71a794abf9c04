SELECT hospital_id, as_of_date, scorecard.* EXCLUDE (hospital_id, hospital_name, year, _gold_ts, _source_batch_id)
FROM (VALUES (DATE '2023-07-01'), (DATE '2024-01-01'), (DATE '2024-07-01')) AS dates (as_of_date), LATERAL (
    WITH bronze_hospital_general AS (FROM bronze_hospital_general WHERE _ingest_ts < as_of_date),
        bronze_readmissions AS (FROM bronze_readmissions WHERE _ingest_ts < as_of_date),
        bronze_hcahps AS (FROM bronze_hcahps WHERE _ingest_ts < as_of_date),
        bronze_timely_care AS (FROM bronze_timely_care WHERE _ingest_ts < as_of_date)
    FROM $gold_scorecard
) AS scorecard
