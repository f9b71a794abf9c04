-- The records of all deliveries that get loaded, with the source columns of every feed.
SELECT feed, _ingest_ts, _source_file, _batch_id, cell.facility_id,
    cell.facility_name, cell.address, cell.city_town, cell.state, cell.zip_code, cell.county_parish,
    cell.telephone_number, cell.hospital_type, cell.hospital_ownership, cell.emergency_services,
    cell.hospital_overall_rating,
    cell.measure_id, cell.measure_name, cell.start_date, cell.end_date, cell.excess_readmission_ratio,
    cell.predicted_readmission_rate, cell.expected_readmission_rate, cell.number_of_discharges,
    cell.hcahps_measure_id, cell.hcahps_question, cell.top_box_percent, cell.bottom_box_percent,
    cell.response_rate_percent,
    cell.score, cell.sample, cell.footnote
FROM $csv_rows
WHERE (feed, _batch_id) IN (SELECT (feed, batch_id) FROM $delivery_status WHERE status = 'loaded')
