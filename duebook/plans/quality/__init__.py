"""Data quality checks for source tables and job outputs. Each check returns its findings as a DataFrame."""
