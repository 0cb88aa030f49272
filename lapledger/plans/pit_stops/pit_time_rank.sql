SELECT race_id, driver_id, position, n_readable AS n_stops, avg_duration,
    rank() OVER (PARTITION BY race_id ORDER BY avg_duration)::INT AS pit_rank
FROM starts JOIN clock_means USING (race_id, driver_id)
WHERE n_readable > 0
