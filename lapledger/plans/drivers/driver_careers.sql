WITH streaks AS (
    SELECT driver_id, count(*) AS length
    FROM (
        SELECT driver_id, position,
            row_number() OVER (PARTITION BY driver_id ORDER BY race_date, race_id)
            - row_number() OVER (PARTITION BY driver_id, position ORDER BY race_date, race_id)
            AS run
        FROM dated_starts
    )
    WHERE position = 1
    GROUP BY driver_id, run
)
SELECT d.driver_id, count(race_id) AS n_starts,
    count(*) FILTER (position = 1) AS n_wins,
    count(*) FILTER (position BETWEEN 1 AND 3) AS n_podiums,
    min(race_date) AS first_date, max(race_date) AS last_date,
    (SELECT coalesce(max(length), 0) FROM streaks s WHERE s.driver_id = d.driver_id)
        AS longest_win_streak
FROM drivers d LEFT JOIN dated_starts USING (driver_id)
GROUP BY d.driver_id
