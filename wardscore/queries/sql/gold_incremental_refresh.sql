WITH stored AS (
    WITH bronze_hospital_general AS (FROM bronze_hospital_general WHERE _ingest_ts < '2024-05-01')
    FROM $gold_peer_benchmarks
),
refreshed AS $gold_peer_benchmarks,
differences AS ((FROM stored EXCEPT FROM refreshed) UNION ALL (FROM refreshed EXCEPT FROM stored))
SELECT *, state IN (SELECT state FROM differences) AS state_changed FROM refreshed
