SELECT ['year_circuit', 'year', NULL, 'all'][grouping(year, circuit_id) + 1] AS level,
    year, circuit_id, count(*) AS n_stops,
    min(ms) / 1000 AS min_seconds, avg(ms) / 1000 AS mean_seconds,
    median(ms) / 1000 AS median_seconds
FROM typed_stops JOIN races USING (race_id)
WHERE ms IS NOT NULL
GROUP BY ROLLUP (year, circuit_id)
HAVING count(*) > 0
