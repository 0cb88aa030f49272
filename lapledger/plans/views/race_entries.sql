SELECT race_id, driver_id FROM results
