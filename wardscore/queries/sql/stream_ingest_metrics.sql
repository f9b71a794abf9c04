SELECT table_name, _ingest_ts::DATE AS load_date,
    count(*) AS n_rows,
    count(*) - count(hospital_id) AS n_missing_id,
    count(*) FILTER (strftime(_ingest_ts, '%Y%m%d') <> _batch_id[:8]) AS n_off_day,
    max(_ingest_ts) AS latest_ts
FROM $raw_facility_rows
GROUP BY ALL
