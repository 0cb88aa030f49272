SELECT driver_id, age_days / 365 AS years_365, age_days / 365.25::DOUBLE AS years_36525
FROM typed_drivers
