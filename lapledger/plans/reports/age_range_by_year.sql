SELECT year, count(*) AS n_races,
    avg(trunc(max_fixed / 365.25::DOUBLE)) AS max_age_fixed,
    avg(trunc(min_fixed / 365.25::DOUBLE)) AS min_age_fixed,
    avg(trunc(max_racing / 365.25::DOUBLE)) AS max_age_racing,
    avg(trunc(min_racing / 365.25::DOUBLE)) AS min_age_racing
FROM (
    SELECT year, max(age_days) AS max_fixed, min(age_days) AS min_fixed,
        max(race_date - born) AS max_racing, min(race_date - born) AS min_racing
    FROM results JOIN typed_drivers USING (driver_id) JOIN races USING (race_id)
    WHERE born IS NOT NULL AND year IS NOT NULL AND race_date IS NOT NULL
    GROUP BY race_id, year
)
GROUP BY year
