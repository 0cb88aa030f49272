SELECT series_id, year, constructor_id, count(*) AS n_stops, median(ms) / 1000 AS median_seconds,
    rank() OVER (PARTITION BY series_id, year ORDER BY median(ms))::INT AS crew_rank
FROM typed_stops JOIN starts USING (race_id, driver_id) JOIN races USING (race_id)
WHERE ms IS NOT NULL AND series_id IS NOT NULL AND year IS NOT NULL AND constructor_id IS NOT NULL
GROUP BY series_id, year, constructor_id
