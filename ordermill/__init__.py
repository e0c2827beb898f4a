"""A marketplace order warehouse on PySpark: ingestion, star schema, quality checks and reports."""

__version__ = "0.1.0"
