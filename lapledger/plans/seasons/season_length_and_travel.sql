WITH seasons AS (
    SELECT series_id, year, count(*) AS n_races
    FROM races
    WHERE series_id IS NOT NULL AND year BETWEEN 1 AND 9999
    GROUP BY ALL
),
legs AS (
    SELECT series_id, year, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(lat - lag(lat, 1, lat) OVER route) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(lag(lat, 1, lat) OVER route))
            * sin(radians(lng - lag(lng, 1, lng) OVER route) / 2) ^ 2
    ))) AS km
    FROM races JOIN circuits USING (circuit_id)
    WHERE race_date IS NOT NULL AND isfinite(lat) AND isfinite(lng)
    WINDOW route AS (PARTITION BY series_id, year ORDER BY race_date, race_id)
),
entrants AS (
    SELECT DISTINCT series_id, year, driver_id, midseason - born AS days
    FROM results JOIN typed_races USING (race_id) JOIN typed_drivers USING (driver_id)
    WHERE born IS NOT NULL
)
SELECT series_id, year, n_races, coalesce(km, 0) AS travel_km,
    count(driver_id) AS n_drivers, avg(days) / 365.25 AS avg_age
FROM seasons
LEFT JOIN (SELECT series_id, year, sum(km) AS km FROM legs GROUP BY ALL) USING (series_id, year)
LEFT JOIN entrants USING (series_id, year)
GROUP BY ALL
