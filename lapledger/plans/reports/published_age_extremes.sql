SELECT race_id,
    trunc(max_age_days / 365)::INT AS max_age,
    o.driver_id AS oldest_driver_id, o.forename AS oldest_forename, o.surname AS oldest_surname,
    trunc(min_age_days / 365)::INT AS min_age,
    y.driver_id AS youngest_driver_id, y.forename AS youngest_forename,
    y.surname AS youngest_surname
FROM age_bounds
JOIN typed_drivers o ON o.age_days = max_age_days
JOIN typed_drivers y ON y.age_days = min_age_days
WHERE race_id IS NOT NULL
