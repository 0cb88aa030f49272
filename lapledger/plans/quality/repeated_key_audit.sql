SELECT dataset, race_id, driver_id, stop_no, count(*) AS n_rows, count(DISTINCT [value]) AS n_values
FROM (
    SELECT 'pit_stops' AS dataset, race_id, driver_id, stop_no, duration AS value
    FROM pit_stops
    WHERE stop_no IS NOT NULL
    UNION ALL SELECT 'results', race_id, driver_id, NULL, position_order FROM results
    UNION ALL SELECT 'driver_standings', race_id, driver_id, NULL, wins FROM driver_standings
)
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
