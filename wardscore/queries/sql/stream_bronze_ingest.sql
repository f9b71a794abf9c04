SELECT cell.facility_id, cell.measure_id, cell.measure_name, cell.score, cell.sample, cell.footnote,
    _ingest_ts, _source_file, _batch_id
FROM $csv_rows
WHERE feed = 'timely_care'
