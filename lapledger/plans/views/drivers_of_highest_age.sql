SELECT race_id, max_age_days, driver_id, forename, surname, age_days
FROM age_bounds JOIN typed_drivers ON age_days = max_age_days
