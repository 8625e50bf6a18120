"""Data quality checks and key repair for loaded data."""
