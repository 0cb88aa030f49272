SELECT (year(race_date) // 10 * 10)::INT AS decade,
    trunc((race_date - born) / 365.25::DOUBLE)::INT AS age,
    count(*) AS n_starts, count(DISTINCT driver_id) AS n_drivers,
    count(*) FILTER (position = 1) AS n_wins,
    count(*) FILTER (position = 1) / count(*) AS win_rate,
    median(position::DOUBLE) AS median_position
FROM dated_starts JOIN typed_drivers USING (driver_id)
WHERE position IS NOT NULL AND born <= race_date
GROUP BY ALL
