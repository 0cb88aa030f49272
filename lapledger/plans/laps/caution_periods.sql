WITH slow AS (
    SELECT race_id, lap, lap - row_number() OVER (PARTITION BY race_id ORDER BY lap) AS period
    FROM (SELECT race_id, lap, median(ms) AS pace FROM laps GROUP BY ALL)
    JOIN (SELECT race_id, median(ms) AS usual FROM laps GROUP BY ALL) USING (race_id)
    WHERE 10 * pace >= 12 * usual
),
periods AS (
    SELECT race_id, min(lap) AS first_lap, max(lap) AS last_lap FROM slow GROUP BY race_id, period
)
SELECT *, (
    SELECT count(*) FROM stops s
    WHERE s.race_id = periods.race_id AND s.lap BETWEEN first_lap AND last_lap
) AS n_stops
FROM periods
