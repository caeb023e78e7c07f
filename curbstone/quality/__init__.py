"""Data quality checks for raw tickets and CSV extracts: missing or malformed values, duplicates and drift."""
