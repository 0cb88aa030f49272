SELECT DISTINCT race_id, driver_id, stop_no, lap, stopped_at, duration
FROM pit_stops
WHERE loaded_at <= stopped_at + INTERVAL 168 HOURS
