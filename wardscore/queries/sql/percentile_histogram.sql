SELECT 5 * (20 * earlier // others) AS pctile_band, count(*) AS n_hospitals
FROM $rating_ranks
GROUP BY pctile_band
ORDER BY pctile_band
