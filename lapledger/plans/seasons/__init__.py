"""Championship, calendar and reliability analyses by season (one series in one year)."""
