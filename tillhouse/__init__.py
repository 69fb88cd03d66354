"""A PySpark retail data warehouse: CSV ingestion, staging, data quality checks, dimensions, facts and reports."""
