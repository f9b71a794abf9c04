SELECT measure_id,
    count(*) AS n_rows,
    count(*) FILTER (coalesce(score, '') = '') AS n_missing,
    count(*) FILTER (score IN ('Not Available', 'N/A', '*')) AS n_suppressed,
    count(number) AS n_numeric,
    count(*) FILTER (number IS NULL AND score NOT IN ('', 'Not Available', 'N/A', '*')) AS n_text,
    min(number) AS min_score,
    max(number) AS max_score,
    avg(number) AS avg_score
FROM (
    SELECT *, try_cast(regexp_extract(score, '^[+-]?[0-9]+([.][0-9]+)?$') AS DOUBLE) AS number
    FROM $silver_care_measure
)
GROUP BY measure_id
