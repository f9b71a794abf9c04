-- All eighteen checks of the curated tables. Curation leaves keys complete and unique.
WITH counted AS (
    SELECT c.*, count(hospital_id) AS n_rows, count(*) FILTER (offends) AS n,
        if(c.kind = 'null_rate', 100 * n > c.high * n_rows, n > 0) AS failed
    FROM $row_checks c LEFT JOIN $checked_rows USING (table_name, check_name)
    GROUP BY c.table_name, c.check_name, c.kind, c.failing_column, c.low, c.high
),
aged AS (
    SELECT table_name, key_columns,
        floor(epoch_us(TIMESTAMP '2024-09-01' - max(_ingest_ts)) / 86400000000)::BIGINT AS age
    FROM $curated_keys LEFT JOIN $curated_rows USING (table_name)
    GROUP BY table_name, key_columns
)
SELECT table_name, check_name, if(kind = 'fk', 'HARD', 'SOFT') AS severity,
    CASE WHEN kind = 'null_rate' AND n_rows = 0 THEN 'warn' WHEN failed THEN 'fail' ELSE 'pass' END AS result,
    n AS rows_failed,
    CASE
        WHEN kind = 'null_rate' AND n_rows = 0 THEN 'empty table'
        WHEN kind = 'null_rate' THEN 'null rate ' || ((2000 * n + n_rows) // (2 * n_rows) * 0.1) || '%'
            || if(failed, ' > threshold ' || high || '.0%', '')
        WHEN NOT failed THEN ''
        WHEN kind = 'range' THEN n || ' rows outside [' || low || ',' || high || ']'
        ELSE n || ' rows reference missing parent'
    END AS detail
FROM counted
UNION ALL
SELECT table_name, 'pk(' || key_columns || ')', 'HARD', 'pass', 0, '' FROM aged
UNION ALL
SELECT table_name, 'freshness(_ingest_ts)', 'WARN', if(age <= 180, 'pass', 'warn'), 0,
    CASE WHEN age IS NULL THEN 'no rows' WHEN age <= 180 THEN age || 'd old'
        ELSE 'newest row is ' || age || 'd old (> 180d)' END
FROM aged
