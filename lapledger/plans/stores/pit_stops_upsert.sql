SELECT DISTINCT ON (race_id, driver_id, stop_no)
    race_id, driver_id, stop_no, lap, stopped_at, duration, loaded_at
FROM pit_stops
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND stop_no IS NOT NULL
ORDER BY loaded_at DESC, duration DESC NULLS LAST, lap DESC NULLS LAST, stopped_at DESC NULLS LAST
