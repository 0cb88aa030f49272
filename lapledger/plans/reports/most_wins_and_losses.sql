WITH records AS (
    SELECT race_id, driver_id,
        count(*) FILTER (position = 1) OVER career AS wins,
        count(*) FILTER (position <> 1) OVER career AS losses
    FROM dated_starts
    WINDOW career AS (PARTITION BY driver_id ORDER BY race_date)
)
SELECT race_id,
    first(driver_id ORDER BY wins DESC, driver_id) AS wins_driver_id, max(wins) AS most_wins,
    first(driver_id ORDER BY losses DESC, driver_id) AS losses_driver_id, max(losses) AS most_losses
FROM records
GROUP BY race_id
