"""Small exploratory views and intermediate steps of the standard reports."""
