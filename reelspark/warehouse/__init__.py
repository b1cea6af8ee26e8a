"""The movie warehouse: dimensions, the rating fact table, deliveries, refreshes and quality checks."""
