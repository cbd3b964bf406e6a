"""Data quality checks for grain, missing values, labels and referential integrity."""
