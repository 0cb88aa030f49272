SELECT driver_id, race_id, avg_duration FROM clock_means
