SELECT *, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms
FROM (
    SELECT race_id, driver_id, lap, (sum(ms) OVER so_far)::BIGINT AS elapsed_ms
    FROM laps
    WHERE lap >= 1
    WINDOW so_far AS (PARTITION BY race_id, driver_id ORDER BY lap)
    QUALIFY count(ms) OVER so_far = lap
)
