WITH visits AS (
    SELECT race_id, driver_id, stopped_at, max(ms) / 1000 AS seconds,
        epoch_us(stopped_at) AS entered, epoch_us(stopped_at) + max(ms) * 1000 AS departed
    FROM typed_stops
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND stopped_at IS NOT NULL AND ms > 0
    GROUP BY race_id, driver_id, stopped_at
)
SELECT v.race_id, v.driver_id, v.stopped_at, v.seconds,
    count(*) FILTER (o.entered <= v.entered) - 1 AS n_in_lane,
    count(*) - 1 AS n_overlapping
FROM visits v
JOIN visits o ON o.race_id = v.race_id AND o.entered < v.departed AND v.entered < o.departed
GROUP BY ALL
