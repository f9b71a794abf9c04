SELECT tbl, count(_batch_id) AS n, count(DISTINCT _batch_id) AS batches, max(_ingest_ts) AS latest
FROM (VALUES
    ('bronze_hospital_general', '_general'),
    ('bronze_readmissions', '_readmissions'),
    ('bronze_hcahps', '_hcahps'),
    ('bronze_timely_care', '_timely_care')
) AS labels (table_name, tbl)
LEFT JOIN $raw_facility_rows USING (table_name)
GROUP BY tbl
ORDER BY tbl
