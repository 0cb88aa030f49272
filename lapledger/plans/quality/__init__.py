"""Data quality checks: deliveries, key integrity, published totals and duplicate registrations."""
