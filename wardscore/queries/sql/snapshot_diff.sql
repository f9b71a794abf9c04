SELECT hospital_id,
    CASE WHEN a.state IS NULL THEN 'insert' WHEN b.state IS NULL THEN 'delete' ELSE 'update' END AS change,
    CASE WHEN change = 'update' THEN concat_ws(',',
        if(a.address IS DISTINCT FROM b.address, 'address', NULL),
        if(a.city IS DISTINCT FROM b.city, 'city', NULL),
        if(a.county IS DISTINCT FROM b.county, 'county', NULL),
        if(a.has_emergency_services IS DISTINCT FROM b.has_emergency_services, 'has_emergency_services', NULL),
        if(a.hospital_name IS DISTINCT FROM b.hospital_name, 'hospital_name', NULL),
        if(a.hospital_ownership IS DISTINCT FROM b.hospital_ownership, 'hospital_ownership', NULL),
        if(a.hospital_type IS DISTINCT FROM b.hospital_type, 'hospital_type', NULL),
        if(a.is_overall_rating_suppressed IS DISTINCT FROM b.is_overall_rating_suppressed,
            'is_overall_rating_suppressed', NULL),
        if(a.overall_rating IS DISTINCT FROM b.overall_rating, 'overall_rating', NULL),
        if(a.phone IS DISTINCT FROM b.phone, 'phone', NULL),
        if(a.state IS DISTINCT FROM b.state, 'state', NULL),
        if(a.zip_code IS DISTINCT FROM b.zip_code, 'zip_code', NULL)
    ) END AS changed_columns,
    a.overall_rating AS old_rating,
    b.overall_rating AS new_rating,
    a._batch_id AS old_batch_id,
    b._batch_id AS new_batch_id
FROM $as_of_snapshot a FULL JOIN $silver_hospital b USING (hospital_id)
WHERE changed_columns IS DISTINCT FROM ''
