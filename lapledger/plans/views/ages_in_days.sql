SELECT driver_id, forename, surname, age_days FROM typed_drivers
