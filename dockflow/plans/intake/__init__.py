"""File ingestion, incremental table updates and data quality checks."""
