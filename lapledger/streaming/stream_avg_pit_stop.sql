SELECT driver_id, race_id, n_rows, n_readable, avg_duration FROM clock_means
