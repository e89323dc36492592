"""Gold fact tables, their incremental updates and their data quality checks."""
