SELECT result_id, race_id, driver_id, stop_no, duration, position
FROM pit_stops s JOIN typed_results r USING (race_id, driver_id)
WHERE r.loaded_at BETWEEN s.loaded_at AND s.loaded_at + INTERVAL 72 HOURS
