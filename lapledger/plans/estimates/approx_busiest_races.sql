SELECT race_id, count(*) AS n_stops, (sum(count(*)) OVER ())::BIGINT AS total_stops
FROM pit_stops
WHERE race_id IS NOT NULL
GROUP BY race_id
QUALIFY 1000 * n_stops >= total_stops
