SELECT result_id, race_id, driver_id, position_order, code, forename, surname, notes
FROM results JOIN drivers USING (driver_id)
