SELECT result_id, race_id, driver_id FROM typed_results WHERE position = 1
