SELECT result_id, race_id, driver_id, position
FROM typed_results
ORDER BY position NULLS FIRST, race_id NULLS FIRST, driver_id NULLS FIRST, result_id
