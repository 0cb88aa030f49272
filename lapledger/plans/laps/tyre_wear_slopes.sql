WITH candidates AS (
    SELECT *, 1 + (
        SELECT count(*) FROM stops s
        WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap
    )::INT AS stint_no
    FROM laps l ANTI JOIN stops USING (race_id, driver_id, lap)
    WHERE lap > 1 AND ms IS NOT NULL
)
SELECT race_id, driver_id, stint_no, count(*) AS n_laps, avg(ms) AS mean_ms,
    regr_slope(ms, lap) AS slope_ms
FROM (
    SELECT * FROM candidates
    QUALIFY 10 * ms <= 11 * min(ms) OVER (PARTITION BY race_id, driver_id, stint_no)
)
GROUP BY ALL
HAVING count(*) >= 5
