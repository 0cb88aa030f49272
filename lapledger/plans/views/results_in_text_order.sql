SELECT result_id, race_id, driver_id, position,
    row_number() OVER (
        PARTITION BY race_id ORDER BY position::VARCHAR NULLS FIRST, result_id
    ) AS line_no
FROM typed_results
