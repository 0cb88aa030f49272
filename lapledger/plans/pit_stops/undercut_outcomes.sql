WITH attempts AS (
    SELECT s.race_id, s.driver_id, s.lap, ahead.driver_id AS rival_id, min(answer.lap) AS rival_lap
    FROM stops s
    JOIN laps own
        ON own.race_id = s.race_id AND own.driver_id = s.driver_id AND own.lap = s.lap::BIGINT - 1
    JOIN laps ahead
        ON ahead.race_id = s.race_id AND ahead.lap = own.lap AND ahead.place = own.place::BIGINT - 1
    JOIN stops answer
        ON answer.race_id = s.race_id AND answer.driver_id = ahead.driver_id AND answer.lap >= s.lap
    GROUP BY ALL
)
SELECT a.*, own.place < rival.place AS passed
FROM attempts a
LEFT JOIN laps own
    ON (own.race_id, own.driver_id, own.lap) = (a.race_id, a.driver_id, a.rival_lap::BIGINT + 1)
LEFT JOIN laps rival
    ON (rival.race_id, rival.driver_id, rival.lap)
        = (a.race_id, a.rival_id, a.rival_lap::BIGINT + 1)
WHERE a.rival_lap::BIGINT - a.lap BETWEEN 1 AND 3
