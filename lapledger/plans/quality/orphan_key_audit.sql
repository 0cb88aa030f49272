WITH referring AS (
    SELECT 'pit_stops' AS dataset, race_id, driver_id FROM pit_stops
    UNION ALL SELECT 'results', race_id, driver_id FROM results
    UNION ALL SELECT 'driver_standings', race_id, driver_id FROM driver_standings
),
ids AS (
    SELECT dataset, 'race_id' AS column_name, race_id AS id, races.race_id IS NULL AS unmatched
    FROM referring LEFT JOIN races USING (race_id)
    UNION ALL
    SELECT dataset, 'driver_id', driver_id, drivers.driver_id IS NULL
    FROM referring LEFT JOIN drivers USING (driver_id)
)
SELECT dataset, column_name, count(unmatched) AS n_rows, count(unmatched) - count(id) AS n_null,
    count(id) FILTER (unmatched) AS n_orphan_rows,
    count(DISTINCT id) FILTER (unmatched) AS n_orphan_ids
FROM (
    SELECT *, unnest(['race_id', 'driver_id']) AS column_name
    FROM (SELECT unnest(['pit_stops', 'results', 'driver_standings']) AS dataset)
)
LEFT JOIN ids USING (dataset, column_name)
GROUP BY ALL
