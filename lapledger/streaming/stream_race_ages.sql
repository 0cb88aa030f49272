SELECT race_id, count(*) AS n_results,
    max(trunc((race_date - born) / 365.25::DOUBLE))::INT AS max_age,
    min(trunc((race_date - born) / 365.25::DOUBLE))::INT AS min_age,
    max_age - min_age AS age_range
FROM results JOIN typed_drivers USING (driver_id) JOIN races USING (race_id)
WHERE born IS NOT NULL AND race_date IS NOT NULL
GROUP BY race_id
