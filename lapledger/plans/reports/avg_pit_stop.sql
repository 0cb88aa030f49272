SELECT driver_id, race_id, avg_duration FROM plain_means
