SELECT driver_id, position AS position_order, m.race_id, avg_duration
FROM typed_results JOIN plain_means m USING (driver_id)
ORDER BY position::VARCHAR NULLS FIRST
