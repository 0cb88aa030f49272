SELECT result_id, year, r.race_id, r.driver_id, drivers.surname, position,
    trunc((race_date - born) / 365.25::DOUBLE)::INT AS age,
    coalesce(n_rows, 0) AS n_stops, avg_duration
FROM typed_results r
LEFT JOIN races USING (race_id)
LEFT JOIN drivers USING (driver_id)
LEFT JOIN typed_drivers USING (driver_id)
LEFT JOIN clock_means USING (race_id, driver_id)
