WITH daily AS (
    SELECT DISTINCT ON (circuit_id, race_date)
        circuit_id, race_date, race_id, driver_id, ms AS lap_ms
    FROM laps JOIN races USING (race_id)
    WHERE ms IS NOT NULL AND circuit_id IS NOT NULL AND race_date IS NOT NULL
    ORDER BY ms, race_id, driver_id
)
SELECT *, (
    SELECT min(e.lap_ms) FROM daily e
    WHERE e.circuit_id = d.circuit_id AND e.race_date < d.race_date
) - lap_ms AS gain_ms
FROM daily d
WHERE gain_ms IS NULL OR gain_ms > 0
