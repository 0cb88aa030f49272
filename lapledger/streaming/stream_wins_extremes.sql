SELECT race_id, count(*) AS n_drivers,
    first(driver_id ORDER BY wins DESC, driver_id) AS top_driver_id, max(wins) AS top_wins,
    first(driver_id ORDER BY wins, driver_id) AS worst_driver_id, min(wins) AS fewest_wins
FROM (
    SELECT DISTINCT ON (race_id, driver_id) *
    FROM typed_standings
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND wins IS NOT NULL
    ORDER BY loaded_at DESC, standing_id DESC
)
GROUP BY race_id
