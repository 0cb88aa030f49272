SELECT driver_id, code, position AS position_order, m.race_id, avg_duration
FROM typed_results JOIN plain_means m USING (driver_id) JOIN typed_drivers USING (driver_id)
