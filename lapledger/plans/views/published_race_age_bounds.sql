SELECT race_id, max_age_days, min_age_days FROM age_bounds
