SELECT race_id, driver_id, ms / 1000 AS seconds, min(lap) AS first_lap
FROM (
    SELECT * FROM typed_stops
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
    QUALIFY ms = min(ms) OVER (PARTITION BY race_id)
)
GROUP BY ALL
