SELECT driver_id, position AS position_order, race_id, avg_duration
FROM typed_results JOIN clock_means USING (race_id, driver_id)
ORDER BY race_id, position NULLS FIRST, driver_id
