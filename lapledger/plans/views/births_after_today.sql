SELECT driver_id, born AS dob, born > current_date AS in_future FROM typed_drivers
