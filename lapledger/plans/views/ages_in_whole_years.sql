SELECT driver_id, forename, surname, trunc(age_days / 365.25::DOUBLE)::INT AS age FROM typed_drivers
