SELECT cell.facility_id, cell.facility_name, cell.address, cell.city_town, cell.state, cell.zip_code,
    cell.county_parish, cell.telephone_number, cell.hospital_type, cell.hospital_ownership,
    cell.emergency_services, cell.hospital_overall_rating, _ingest_ts, _source_file, _batch_id
FROM $csv_rows
WHERE feed = 'hospital_general'
