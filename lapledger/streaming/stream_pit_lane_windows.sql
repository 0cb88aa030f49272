WITH placed AS (
    SELECT race_id, ms, stopped_at - to_microseconds(
        (epoch_us(stopped_at) % 300000000 + 300000000) % 300000000 + unnest([0, 300000000])
    ) AS window_start
    FROM typed_stops
    WHERE race_id IS NOT NULL AND loaded_at <= stopped_at + INTERVAL 2 HOURS
)
SELECT race_id, window_start, count(*) AS n_stops, avg(ms) / 1000 AS avg_seconds,
    max(ms) / 1000 AS max_seconds
FROM placed
GROUP BY ALL
