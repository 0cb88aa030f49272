WITH RECURSIVE linked(driver_id, other_id) AS (
    SELECT DISTINCT driver_id, driver_id FROM results WHERE driver_id IS NOT NULL
    UNION
    SELECT teammate_id, other_id
    FROM linked JOIN teammates USING (driver_id)
    WHERE other_id < teammate_id
)
SELECT driver_id, min(other_id) AS group_id,
    count(*) OVER (PARTITION BY min(other_id)) AS group_size
FROM linked
GROUP BY driver_id
