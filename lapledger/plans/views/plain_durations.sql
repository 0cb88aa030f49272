SELECT race_id, driver_id, nullif(nullif(duration, ''), '\N') AS duration, plain_seconds AS seconds
FROM typed_stops
