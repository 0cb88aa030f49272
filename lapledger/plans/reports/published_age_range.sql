SELECT race_id, year, name,
    max(trunc(age_days / 365.25::DOUBLE))::INT AS max_age,
    min(trunc(age_days / 365.25::DOUBLE))::INT AS min_age,
    max_age - min_age AS age_range
FROM pit_stops JOIN typed_drivers USING (driver_id) JOIN typed_races USING (race_id)
WHERE driver_id IN (SELECT driver_id FROM results)
GROUP BY race_id, year, name
