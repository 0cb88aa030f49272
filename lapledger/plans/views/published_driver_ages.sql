SELECT driver_id, born AS birth_date, age_days,
    trunc(age_days / 365)::INT AS age_365,
    trunc(age_days / 365.25::DOUBLE)::INT AS age_36525
FROM typed_drivers
