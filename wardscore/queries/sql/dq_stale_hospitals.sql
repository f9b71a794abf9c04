SELECT table_name, hospital_id, max(_ingest_ts) AS newest_ts,
    (epoch_us(TIMESTAMP '2024-09-01' - newest_ts) // 86400000000)::INTEGER AS age_days, count(*) AS n_rows
FROM $curated_rows
GROUP BY table_name, hospital_id
HAVING age_days > 180
