WITH spells AS (
    SELECT race_id, driver_id, min(lap) AS first_lap, max(lap) AS last_lap, count(*)::INT AS n_laps
    FROM (
        SELECT *, lap - row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS spell
        FROM laps
        WHERE place = 1
    )
    GROUP BY race_id, driver_id, spell
)
SELECT *, EXISTS (
    FROM stops s
    WHERE s.race_id = spells.race_id AND s.driver_id = spells.driver_id
        AND s.lap::BIGINT - last_lap IN (0, 1)
) AS ended_at_stop
FROM spells
