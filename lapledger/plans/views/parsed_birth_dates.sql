SELECT driver_id, nullif(nullif(dob, ''), '\N') AS dob, born
FROM drivers JOIN typed_drivers USING (driver_id)
