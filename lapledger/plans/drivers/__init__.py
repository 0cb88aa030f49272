"""Jobs that analyze driver careers, form and age over time."""
