SELECT
    row_number() OVER (
        ORDER BY ms NULLS FIRST, race_id NULLS FIRST, driver_id NULLS FIRST, stop_no NULLS FIRST
    ) AS row_no,
    ms / 1000 AS seconds, race_id, driver_id, stop_no
FROM typed_stops
