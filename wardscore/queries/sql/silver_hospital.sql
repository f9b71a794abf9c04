SELECT * EXCLUDE (precedence), TIMESTAMP '2024-09-01' AS _silver_ts
FROM $ordered_directory
WHERE hospital_id IS NOT NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY hospital_id) AND state <> ''
