SELECT scorecard.*
FROM (SELECT DISTINCT year(_ingest_ts) AS load_year FROM bronze_hospital_general), LATERAL (
    WITH bronze_hospital_general AS (FROM bronze_hospital_general WHERE year(_ingest_ts) = load_year),
        bronze_readmissions AS (FROM bronze_readmissions WHERE year(_ingest_ts) = load_year),
        bronze_hcahps AS (FROM bronze_hcahps WHERE year(_ingest_ts) = load_year),
        bronze_timely_care AS (FROM bronze_timely_care WHERE year(_ingest_ts) = load_year)
    FROM $gold_scorecard
) AS scorecard
