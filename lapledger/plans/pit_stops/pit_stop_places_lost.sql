SELECT s.race_id, s.driver_id, s.lap, b.place AS place_before, a.place AS place_after,
    a.place - b.place AS places_lost
FROM stops s
LEFT JOIN laps b ON (b.race_id, b.driver_id, b.lap) = (s.race_id, s.driver_id, s.lap::BIGINT - 1)
LEFT JOIN laps a ON (a.race_id, a.driver_id, a.lap) = (s.race_id, s.driver_id, s.lap::BIGINT + 1)
WHERE EXISTS (
    FROM laps l WHERE l.race_id = s.race_id AND l.driver_id = s.driver_id AND l.place IS NOT NULL
)
