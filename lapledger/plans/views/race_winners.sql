SELECT result_id, race_id, year, name, driver_id, forename, surname
FROM typed_results JOIN typed_races USING (race_id) JOIN typed_drivers USING (driver_id)
WHERE position = 1
