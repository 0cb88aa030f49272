WITH runners AS (
    SELECT * FROM starts WHERE distance >= 1 AND race_id IN (SELECT race_id FROM stops)
),
ends AS (
    SELECT race_id, driver_id, distance AS last_lap FROM runners
    UNION ALL
    SELECT race_id, driver_id, lap
    FROM runners JOIN stops USING (race_id, driver_id)
    WHERE lap >= 1 AND lap < distance
)
SELECT race_id, driver_id, (row_number() OVER entry)::INT AS stint_no,
    lag(last_lap, 1, 0) OVER entry + 1 AS first_lap, last_lap,
    last_lap - lag(last_lap, 1, 0) OVER entry AS n_laps
FROM ends
WINDOW entry AS (PARTITION BY race_id, driver_id ORDER BY last_lap)
