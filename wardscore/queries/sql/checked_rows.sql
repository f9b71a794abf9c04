-- Each curated row beside each row-counting check of its table, and whether that check counts it.
SELECT *,
    CASE failing_column
        WHEN 'hospital_id' THEN hospital_id
        WHEN 'state' THEN state
        WHEN 'hospital_name' THEN hospital_name
        WHEN 'overall_rating' THEN overall_rating::VARCHAR
        WHEN 'predicted_readmission_rate' THEN predicted_readmission_rate::VARCHAR
        WHEN 'top_box_percent' THEN top_box_percent::VARCHAR
        WHEN 'bottom_box_percent' THEN bottom_box_percent::VARCHAR
    END AS failing_value,
    CASE kind
        WHEN 'null_rate' THEN failing_value IS NULL
        WHEN 'range' THEN try_cast(failing_value AS DOUBLE) NOT BETWEEN low AND high
        WHEN 'fk' THEN state IS NULL
    END AS offends
FROM $curated_rows JOIN $row_checks USING (table_name)
