WITH ranked AS (
    SELECT race_id,
        rank() OVER (PARTITION BY race_id ORDER BY avg_duration)
            + (count(*) OVER (PARTITION BY race_id, avg_duration) - 1) / 2 AS time_rank,
        rank() OVER (PARTITION BY race_id ORDER BY position)
            + (count(*) OVER (PARTITION BY race_id, position) - 1) / 2 AS place_rank
    FROM starts JOIN clock_means USING (race_id, driver_id)
    WHERE n_readable > 0 AND position IS NOT NULL
)
SELECT race_id, count(*) AS n_drivers,
    CASE WHEN max(time_rank) > min(time_rank) AND max(place_rank) > min(place_rank)
        THEN corr(time_rank, place_rank) END AS rho
FROM ranked
GROUP BY race_id
HAVING count(*) >= 3
