"""Continuous data marts on Spark: JSON ingestion, change-feed merges, dead-letter handling and SCD Type 2 history."""

__version__ = "0.1.0"
