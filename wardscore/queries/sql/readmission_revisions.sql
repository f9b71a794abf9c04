WITH publications AS (
    SELECT hospital_id, measure_id, start_date, _ingest_ts, predicted_readmission_rate AS rate
    FROM $typed_readmissions
    WHERE hospital_id IS NOT NULL AND measure_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY hospital_id, measure_id, start_date, _ingest_ts)
        AND rate IS NOT NULL
),
marked AS (
    SELECT *,
        rate <> lag(rate) OVER (PARTITION BY hospital_id, measure_id, start_date ORDER BY _ingest_ts) AS revised
    FROM publications
)
SELECT hospital_id, measure_id, start_date,
    count(*) AS n_publications,
    count(*) FILTER (revised) AS n_revisions,
    first(rate ORDER BY _ingest_ts) AS first_rate,
    last(rate ORDER BY _ingest_ts) AS last_rate,
    (last_rate - first_rate)::DECIMAL(6, 4) AS net_change,
    max(_ingest_ts) FILTER (revised) AS last_revised_ts
FROM marked
GROUP BY hospital_id, measure_id, start_date
HAVING n_revisions > 0
