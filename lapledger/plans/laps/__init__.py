"""Jobs that analyze races using lap times and track positions."""
