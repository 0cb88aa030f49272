SELECT circuit_id, n_stops, count(*) AS n_results,
    count(*) FILTER (position = 1) AS n_wins,
    count(*) FILTER (position BETWEEN 1 AND 3) AS n_podiums,
    avg(position) AS mean_position
FROM (
    SELECT circuit_id, position, (
        SELECT count(*) FROM stops s WHERE s.race_id = r.race_id AND s.driver_id = r.driver_id
    )::INT AS n_stops
    FROM typed_results r JOIN races USING (race_id) JOIN finish_statuses USING (status_id)
    WHERE driver_id IS NOT NULL AND position IS NOT NULL AND circuit_id IS NOT NULL
        AND category = 'finished' AND race_id IN (SELECT race_id FROM stops)
)
GROUP BY ALL
