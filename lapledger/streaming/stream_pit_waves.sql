WITH marked AS (
    SELECT race_id, stopped_at,
        stopped_at > lag(stopped_at) OVER (PARTITION BY race_id ORDER BY stopped_at)
            + INTERVAL 60 SECONDS AS is_new
    FROM pit_stops
    WHERE race_id IS NOT NULL AND loaded_at <= stopped_at + INTERVAL 2 HOURS
)
SELECT race_id, min(stopped_at) AS first_at, max(stopped_at) AS last_at, count(*) AS n_stops
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY race_id ORDER BY stopped_at) AS wave
    FROM marked
)
GROUP BY race_id, wave
