SELECT driver_id, forename, surname FROM typed_drivers
